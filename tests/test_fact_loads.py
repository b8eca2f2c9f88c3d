"""Tests for incremental fact loads from extracts and for applying change batches."""

from datetime import timedelta

import pytest

from blotter.operators.merge import Merge
from blotter.plans import deliveries
from blotter.plans.fact_loads import (
    detect_drift,
    find_cutoff,
    load_fact,
    find_missed_rows,
    overwrite_recent_months,
    replay_fact_loads,
)
from blotter.plans.growing_star import count_dimension_usage, replay_star_loads
from blotter.plans.layout import (
    AFTER_CALENDAR,
    BEFORE_CALENDAR,
    DIM_OFFENSE,
    FACT,
    LOAD_LOG,
)
from blotter.plans.load_audit import read_load_log, replay_audited_loads
from blotter.plans.quality import enforce_referential_integrity
from blotter.plans.runs import Run
from blotter.queries.common import read_changes, read_downloads, read_raw
from blotter.queries.statements import statement
from tests.builders import (
    parse_timestamp,
    make_change,
    make_df,
    make_incident,
    stopped_before_publishing,
)
from tests.comparison import assert_matches_sql, to_multiset

FIRST_LOAD = {"A": "2024-03-01", "B": "2024-03-18", "C": "2024-03-20 12:00"}
SECOND_LOAD = {
    "A": "2024-03-01",
    "B": "2024-03-18",
    "D": "2024-03-13 12:00",
    "E": "2024-03-13 11:59:59",
    "G": None,
}


def download(times_by_id, address="old"):
    rows = (
        make_incident(row_id, *pair, street_address=address, run_id=0)
        for row_id, pair in enumerate(times_by_id.items())
    )
    return make_df("incident_extracts", *rows)


def addresses(warehouse):
    return dict(warehouse.read(FACT).select("incident_id", "street_address").collect())


def test_incremental_load_uses_lookback_window_and_full_refresh_loads_all_rows(
    warehouse,
):
    second_extract_df = download({**SECOND_LOAD, None: "2024-03-21"}, "new")
    assert load_fact(warehouse, download(FIRST_LOAD)).cutoff is None
    load = load_fact(warehouse, second_extract_df)
    assert (load.cutoff, load.merge) == (
        parse_timestamp("2024-03-13 12:00"),
        Merge(set_aside=1, inserted=1, matched=1),
    )
    assert addresses(warehouse) == {"A": "old", "B": "new", "C": "old", "D": "new"}

    missed_df = find_missed_rows(
        second_extract_df, {Run(parse_timestamp("2024-03-22")): load}
    )
    assert dict(missed_df.select("incident_id", "reason").collect()) == {
        "E": "before_cutoff",
        "G": "no_time",
    }
    drift_df = detect_drift(warehouse.read(FACT), second_extract_df).select(
        "incident_id", "drift"
    )
    assert dict(drift_df.collect()) == {
        "A": "stale",
        "C": "withdrawn",
        "E": "missing",
        "G": "missing",
    }

    load_fact(warehouse, second_extract_df, full_refresh=True)
    assert addresses(warehouse) == dict.fromkeys(SECOND_LOAD, "new")


def test_find_cutoff_applies_lookback_and_cap(warehouse):
    load_fact(
        warehouse,
        download({"A": "2023-11-10", "B": "2024-03-18", "C": "2202-01-15", "D": None}),
    )
    fact = warehouse.table(FACT)
    assert find_cutoff(fact) == parse_timestamp("2202-01-08")
    assert find_cutoff(
        fact, timedelta(days=1), cap=parse_timestamp("2024-03-18")
    ) == parse_timestamp("2024-03-17")
    assert find_cutoff(fact, cap=parse_timestamp("2024-03-17")) == parse_timestamp(
        "2023-11-03"
    )
    assert find_cutoff(fact, cap=parse_timestamp("2100-01-01")) == parse_timestamp(
        "2024-03-11"
    )
    assert find_cutoff(fact, cap=parse_timestamp("2020-01-01")) == parse_timestamp(
        "1899-12-25"
    )


def test_load_scans_extract_once_and_does_not_rewrite_older_partitions(
    spark, warehouse
):
    load_fact(
        warehouse,
        download(
            {"A": "1999-01-01", "B": "2001-01-01", "C": "2024-01-10", "D": "2024-03-18"}
        ),
    )
    folders_before = dict(warehouse.table(FACT).folders)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    second_extract_df = download({"D": "2024-03-18", "E": "2024-04-01"}, "new")
    load_fact(
        warehouse,
        second_extract_df.mapInArrow(count_scanned_rows, second_extract_df.schema),
    )
    assert rows_scanned.value == 2
    unchanged_partitions = [
        month
        for folder, month in folders_before.items()
        if folder in warehouse.table(FACT).folders
    ]
    assert unchanged_partitions == [BEFORE_CALENDAR, 202401]


def test_interrupted_audited_loads_are_logged_exactly_once(
    spark, warehouse, awkward_tables
):
    downloads = read_downloads(spark, awkward_tables)
    for table, publish_count in ((LOAD_LOG, 0), (FACT, 1), (LOAD_LOG, 1)):
        with stopped_before_publishing(table, after=publish_count):
            replay_audited_loads(warehouse, *downloads)
    for _ in range(2):
        replay_audited_loads(warehouse, *downloads)
    assert_matches_sql(
        read_load_log(warehouse).drop("run_at"),
        statement("load_run_audit"),
        awkward_tables,
    )


def test_interrupted_star_load_preserves_referential_integrity(
    spark, warehouse, awkward_tables
):
    downloads = read_downloads(spark, awkward_tables)
    for table in (DIM_OFFENSE, FACT):
        with stopped_before_publishing(table, after=1):
            replay_star_loads(warehouse, *downloads)
        enforce_referential_integrity(warehouse)
    for _ in range(2):
        replay_star_loads(warehouse, *downloads)
    assert_matches_sql(
        count_dimension_usage(warehouse),
        statement("star_incremental_dimensions"),
        awkward_tables,
    )


def test_load_accepts_extract_without_row_ids(warehouse):
    load_fact(
        warehouse, download(FIRST_LOAD).union(download(FIRST_LOAD)).drop("row_id")
    )
    assert warehouse.read(FACT).count() == 3


@pytest.mark.parametrize(
    "query, options",
    [
        ("fact_incremental_capped", {"capped": True}),
        ("fact_scheduled_refresh", {"refresh_when_flagged": True}),
    ],
)
def test_partitioned_fact_replay_resumes_after_interruption(
    spark, warehouse, awkward_tables, query, options
):
    downloads = read_downloads(spark, awkward_tables)
    with stopped_before_publishing(FACT, after=3):
        replay_fact_loads(warehouse, *downloads, **options)
    assert [
        run.run_id for run in replay_fact_loads(warehouse, *downloads, **options)
    ] == [8, 1]
    assert not replay_fact_loads(warehouse, *downloads, **options)
    assert_matches_sql(warehouse.read(FACT), statement(query), awkward_tables)


def test_month_overwrite_does_not_rewrite_other_partitions(warehouse):
    first_extract_df = download(
        {"A": "2024-01-31", "B": "2024-02-01", "C": "2024-03-05", "N": None}
    )
    overwrite_recent_months(
        warehouse, first_extract_df, Run(parse_timestamp("2024-04-01"))
    )
    unchanged_folders = {
        folder
        for folder, month in warehouse.table(FACT).folders.items()
        if month != 202402
    }
    second_extract_df = download(
        {"A": "2024-01-31", "D": "2024-02-02", "E": "2024-04-20", "N": None}, "new"
    )
    overwrite_recent_months(
        warehouse, second_extract_df, Run(parse_timestamp("2024-05-01"))
    )
    assert addresses(warehouse) == {
        "A": "old",
        "C": "old",
        "D": "new",
        "E": "new",
        "N": "old",
    }
    assert unchanged_folders < set(warehouse.table(FACT).folders)


def test_months_in_same_partition_are_overwritten_independently(warehouse):
    overwrite_recent_months(
        warehouse,
        download({"A": "2202-01-20", "B": "2202-02-20", "C": "2100-01-01"}),
        Run(parse_timestamp("2024-04-01")),
    )
    overwrite_recent_months(
        warehouse,
        download({"A": "2202-01-20", "D": "2202-02-01"}, "new"),
        Run(parse_timestamp("2024-05-01")),
    )
    assert addresses(warehouse) == {"A": "old", "C": "old", "D": "new"}
    assert list(warehouse.table(FACT).folders.values()) == [AFTER_CALENDAR]


def test_month_overwrite_is_idempotent_even_when_it_lowers_cutoff(warehouse):
    load_fact(warehouse, download({"A": "2024-02-10", "B": "2024-03-09"}))
    for _ in range(2):
        overwrite_recent_months(
            warehouse,
            download({"A": "2024-02-10", "B": "2024-03-05"}, "new"),
            Run(parse_timestamp("2024-04-01")),
        )
    assert to_multiset(
        warehouse.read(FACT).select("incident_id", "street_address")
    ) == to_multiset([("A", "old"), ("B", "new")])


def merge_noting_the_batch(warehouse, changes):
    deliveries.merge_deliveries(warehouse, changes, carry=["last_batch_no"])


@pytest.mark.parametrize(
    "query, start, apply",
    [
        ("fact_merge_changes", load_fact, merge_noting_the_batch),
        (
            "fact_delete_insert",
            deliveries.start_unkeyed_fact,
            deliveries.delete_insert_deliveries,
        ),
        (
            "fact_append_changes",
            deliveries.start_unkeyed_fact,
            deliveries.append_deliveries,
        ),
    ],
)
def test_applying_batches_incrementally_matches_single_load(
    spark, warehouse, awkward_tables, query, start, apply
):
    changes_df = read_changes(spark, awkward_tables)
    start(warehouse, read_raw(spark, awkward_tables))
    apply(warehouse, changes_df.filter("batch_no = -1"))
    with stopped_before_publishing(FACT):
        apply(warehouse, changes_df.filter("batch_no = 4"))
    for batch_filter in ("batch_no <= 4", "batch_no = 9", "true"):
        apply(warehouse, changes_df.filter(batch_filter))
    assert_matches_sql(warehouse.read(FACT), statement(query), awkward_tables)


def test_out_of_order_batch_is_not_lost(warehouse):
    first_change = make_change(1, 1, "a", "2026-01-05")
    second_change = make_change(2, 2, "b", "2026-02-05")
    deliveries.append_deliveries(warehouse, make_df("incident_changes", second_change))
    deliveries.append_deliveries(
        warehouse, make_df("incident_changes", first_change, second_change)
    )
    assert to_multiset(warehouse.read(FACT).select("batch_no")) == to_multiset(
        [(1,), (2,)]
    )
