"""Tests for data quality checks, DataFrame comparison and quarantine."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.operators import checks
from blotter.operators.compare import differing_rows
from blotter.plans import quality
from blotter.plans.layout import FACT, QUARANTINE
from tests.builders import parse_timestamp, make_df, make_incident
from tests.comparison import to_multiset


@pytest.fixture
def relations(spark):
    dates = [date(2020, 1, 1), date(2020, 1, 2), date(9000, 1, 1), None, None, None]
    return {
        "child": make_df(
            "id string, day date", *zip(["a", "a", "", "", "b", None], dates)
        ),
        "parent": make_df("code string", ("a",), ("a",), (None,), ("unused",)),
        "nothing": make_df("id string"),
    }


def test_failure_counts_match_violation_rows(relations):
    expected = {
        checks.not_null("child", "id"): 1,
        checks.unique("child", "id"): 2,
        checks.unique("child", "day"): 0,
        checks.unique("nothing", "id"): 0,
        checks.relationship("child", "id", "parent", "code"): 3,
        checks.relationship("child", "id", "nothing"): 5,
        checks.accepted_values("child", "id", ["a", "b", None]): 2,
        checks.not_future("child", "day", date(2020, 1, 1)): 2,
        checks.not_future("child", "day"): 1,
        checks.row_check("child", "short", F.length("id") < 1): 2,
        checks.no_rows(
            "child",
            "doubled",
            lambda dfs: dfs["child"].join(dfs["parent"], F.expr("id = code")),
        ): 4,
    }
    results = checks.run_checks(list(expected), relations)
    assert [result.failures for result in results] == list(expected.values())
    assert [check.violations(relations).count() for check in expected] == list(
        expected.values()
    )


def test_only_error_severity_fails_run(relations):
    non_blocking_checks = [
        checks.not_null("child", "id", severity="warn"),
        checks.unique("child", "day"),
    ]
    assert [
        result.status for result in checks.run_checks(non_blocking_checks, relations)
    ] == ["warn", "pass"]
    quality.enforce_checks(non_blocking_checks, relations)
    with pytest.raises(
        quality.ChecksFailedError, match="FAIL unique on child.id: 2 failures"
    ):
        quality.enforce_checks(
            [*non_blocking_checks, checks.unique("child", "id")], relations
        )
    with pytest.raises(ValueError):
        checks.unique("child", "id", severity="fatal")


def test_freshness_uses_whole_seconds_and_ignores_future_timestamps(spark):
    timestamps = {
        "edge": ["2026-01-01 00:00:00.5"],
        "old": ["2026-01-01", "2030-01-01"],
        "silent": [],
    }
    source_dfs = {
        name: make_df("t timestamp_ntz", *zip(map(parse_timestamp, values)))
        for name, values in timestamps.items()
    }
    freshness_df = checks.freshness(
        source_dfs, parse_timestamp("2026-01-01 00:01:01"), timedelta(minutes=1)
    ).drop("newest_at")
    assert to_multiset(freshness_df) == to_multiset(
        [("edge", 60, "fresh"), ("old", 61, "stale"), ("silent", None, "stale")]
    )


def test_differing_rows_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df("n int", (1,), (1,), (None,), (2,))
    right_df = make_df("n int", (1,), (None,), (3,))
    assert to_multiset(differing_rows(left_df, right_df)) == to_multiset(
        [(1, 2, 1), (2, 1, 0), (3, 0, 1)]
    )


def test_each_record_is_written_once_to_fact_or_quarantine(warehouse):
    rows = [make_incident(1, "a"), make_incident(2, "a"), make_incident(3, "a", "junk")]
    rows += [make_incident(4, None), make_incident(5, "b", "2202-1-1")]
    quality.publish_with_quarantine(warehouse, make_df("raw_incidents", *rows, *rows))
    assert warehouse.read(FACT).select("incident_id").collect() == [("a",)]
    assert to_multiset(
        warehouse.read(QUARANTINE).select(
            "row_id", "offense_category", "outcome", "copies"
        )
    ) == to_multiset(
        (row_id, "THEFT", outcome, 2)
        for row_id, outcome in {
            1: "superseded",
            3: "null_date",
            4: "null_id",
            5: "future_date",
        }.items()
    )
