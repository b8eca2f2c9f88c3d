"""Tests for SCD Type 2 history tables."""

import pytest

from blotter.operators import history
from blotter.operators.grouping import DuplicateKeyError
from blotter.plans import snapshots
from blotter.plans.layout import DELIVERED_HISTORY, INCIDENT_HISTORY, OFFENSE_HISTORY
from blotter.queries.common import read_changes, read_downloads
from blotter.queries.statements import statement
from blotter.warehouse import TableSpec
from tests.builders import parse_timestamp, make_df, stopped_before_publishing
from tests.comparison import assert_matches_sql, to_multiset

SPEC = TableSpec("snapshots.things", history.OPEN_CLOSED_PARTITIONING)
T1, T2, T3, T4, T5 = (parse_timestamp(f"2023-0{month}-01") for month in range(1, 6))


def observe(table, snapshot_time, *rows):
    return history.snapshot_by_check(
        table, make_df("id string, kind string", *rows), ["id"], ["kind"], snapshot_time
    )


def test_versions_open_and_close_as_values_change(warehouse):
    table = warehouse.table(SPEC)
    observe(table, T1, ("x", "theft"), ("y", None), ("z", "fraud"), (None, "nobody"))
    observe(table, T2, ("x", "property"), ("y", "arson"), ("w", "drugs"))
    closed_folders = {
        folder for folder, is_closed in table.folders.items() if is_closed
    }
    observe(table, T3, ("x", "property"), ("y", "arson"), ("w", "drugs"))
    observe(table, T4, ("x", "theft"), ("y", "arson"), ("w", None))
    assert not observe(table, T2, ("x", "replayed"))
    with pytest.raises(DuplicateKeyError):
        observe(table, T5, ("x", "theft"), ("x", None), ("v", "new"))

    versions_df = table.read()
    assert to_multiset(
        versions_df.select("id", "kind", "valid_from", "valid_to")
    ) == to_multiset(
        [
            *(
                ("x", "theft", T1, T2),
                ("x", "property", T2, T4),
                ("x", "theft", T4, None),
            ),
            *(("y", None, T1, T2), ("y", "arson", T2, None)),
            *(("w", "drugs", T2, T4), ("w", None, T4, None)),
            ("z", "fraud", T1, None),
        ]
    )
    assert closed_folders and closed_folders < set(table.folders)
    assert (
        versions_df.filter("scd_id RLIKE '^[0-9a-f]{32}$'")
        .select("scd_id")
        .distinct()
        .count()
        == 8
    )
    assert (
        history.get_versions_as_of(versions_df, T2).filter("id = 'x'").first().kind
        == "property"
    )

    unmatched_events = [("x", parse_timestamp("2022-01-01")), ("x", None), (None, T2)]
    events_df = make_df(
        "id string, time timestamp_ntz", ("x", T2), ("x", T2), *unmatched_events
    )
    joined_df = history.join_as_of(events_df, versions_df, ["id"], "time")
    assert to_multiset(joined_df.select("kind")) == to_multiset(
        [("property",)] * 2 + [(None,)] * 3
    )


def test_backfill_matches_interrupted_and_resumed_snapshots(
    spark, warehouse, awkward_tables, caplog
):
    downloads = read_downloads(spark, awkward_tables)
    with stopped_before_publishing(OFFENSE_HISTORY, after=1):
        snapshots.replay_offense_snapshots(warehouse, *downloads)
    assert [
        run.run_id for run in snapshots.replay_offense_snapshots(warehouse, *downloads)
    ] == [3]
    assert "refusing the offense snapshot of 2023-07-02" in caplog.text
    history_df = warehouse.read(OFFENSE_HISTORY)
    assert to_multiset(history_df) == to_multiset(
        snapshots.backfill_offense_history(*downloads)
    )
    assert [
        row.version_no
        for row in snapshots.get_reclassification_timeline(history_df, "c").collect()
    ] == [1]


def test_incident_snapshots_resume_after_interruption(spark, warehouse, awkward_tables):
    downloads = read_downloads(spark, awkward_tables)
    with stopped_before_publishing(INCIDENT_HISTORY, after=3):
        snapshots.replay_incident_snapshots(warehouse, *downloads)
    snapshots.replay_incident_snapshots(warehouse, *downloads)
    history_df = warehouse.read(INCIDENT_HISTORY).drop("scd_id", "updated_at")
    assert_matches_sql(
        history_df, statement("incident_history_by_check"), awkward_tables
    )


def test_change_batch_snapshots_resume_after_interruption(
    spark, warehouse, awkward_tables
):
    changes_df = read_changes(spark, awkward_tables)
    with stopped_before_publishing(DELIVERED_HISTORY, after=2):
        snapshots.snapshot_deliveries(warehouse, changes_df)
    snapshots.snapshot_deliveries(warehouse, changes_df)
    history_df = warehouse.read(DELIVERED_HISTORY).drop("scd_id", "updated_at")
    assert_matches_sql(
        history_df, statement("incident_history_by_timestamp"), awkward_tables
    )
