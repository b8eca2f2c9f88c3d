"""Tests for Parquet stages, typed loads and bulk updates."""

import json

import pytest

from blotter.plans.build import build_star
from blotter.plans.layout import RAW, RAW_TYPED, REJECTED_ROWS
from blotter.plans.parity import compare_targets
from blotter.plans.transfer import load_typed, reclassify, transfer_raw
from blotter.sources.calendar import make_calendar
from blotter.sources.inputs import read_input
from blotter.sources.parquet_stage import CountMismatchError, ParquetStage, export_rows
from tests.builders import (
    make_df,
    make_incident,
    stopped_before_publishing,
    write_parquet_file,
)
from tests.comparison import to_multiset


def test_transfer_is_lossless_and_idempotent(
    spark, warehouse, awkward_tables, tmp_path
):
    raw_df = read_input(spark, awkward_tables, "raw_incidents")
    for _ in range(2):
        result = transfer_raw(raw_df, str(tmp_path / "stage"), warehouse)
    assert (result.loaded, result.skipped, len(result.preview)) == (
        raw_df.count(),
        0,
        5,
    )
    assert warehouse.read(RAW).schema == raw_df.schema
    assert to_multiset(warehouse.read(RAW)) == to_multiset(raw_df)


def test_columns_match_by_name_ignoring_order_and_case(spark, warehouse, tmp_path):
    write_parquet_file(tmp_path / "one" / "1.parquet", "a int, b string", (1, "x"))
    write_parquet_file(tmp_path / "one" / "2.parquet", "B string, A int", ("y", 2))
    other_path = write_parquet_file(
        tmp_path / "other.parquet", "`c.d` boolean, A bigint", (True, 2**40)
    )
    stage = ParquetStage(spark, [str(tmp_path / "one"), other_path])
    table = warehouse.table(RAW)
    stage.create_table(table)
    assert (
        table.read().dtypes == [("a", "bigint"), ("b", "string"), ("c.d", "boolean")]
        and table.read().isEmpty()
    )
    assert stage.copy_into(table).rejects is None
    assert to_multiset(table.read()) == to_multiset(
        [(1, "x", None), (2, "y", None), (2**40, None, True)]
    )


def test_copy_into_skips_and_returns_rows_that_fail_to_cast(spark, warehouse, tmp_path):
    table = warehouse.table(RAW)
    table.replace(make_df("n int", (0,)))
    location = write_parquet_file(
        tmp_path / "rows.parquet", "N string, unused int", ("1", 7), ("x", 8), (None, 9)
    )
    result = ParquetStage(spark, [location]).copy_into(table)
    assert (result.loaded, result.skipped) == (2, 1)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (None,)])
    assert [
        (column, json.loads(row_json)) for column, row_json in result.rejects.collect()
    ] == [("N", {"N": "x", "unused": 8})]


def test_rejected_rows_keep_their_raw_values(warehouse):
    raw_df = make_df(
        "raw_incidents",
        make_incident(1, "a", latitude="0", ward=" "),
        make_incident(2, "b", latitude="n/a", ward="UNK"),
    )
    assert load_typed(warehouse, raw_df) == (1, 1)
    assert warehouse.read(RAW_TYPED).select("latitude", "ward").collect() == [
        (0.0, None)
    ]
    assert warehouse.read(REJECTED_ROWS).select(
        "bad_column", "latitude", "ward"
    ).first() == ("latitude", "n/a", "UNK")


def test_reclassify_updates_only_category_of_matching_rows(warehouse):
    rows = [
        make_incident(1, "a", notes="kept"),
        make_incident(2, "b", offense_description="Shoplifting/Minor"),
    ]
    warehouse.table(RAW).replace(make_df("raw_incidents", *rows))
    with stopped_before_publishing(RAW):
        reclassify(warehouse, " SHOPLIFTING", "Retail's")
    assert to_multiset(warehouse.read(RAW)) == to_multiset(
        make_df("raw_incidents", *rows)
    )
    for _ in range(2):
        reclassify(warehouse, " SHOPLIFTING", "Retail's")
    assert to_multiset(warehouse.read(RAW)) == to_multiset(
        make_df("raw_incidents", {**rows[0], "offense_category": "Retail's"}, rows[1])
    )


def test_compare_targets_detects_mismatches(spark, new_warehouse):
    source, target = new_warehouse(), new_warehouse()
    rows = [
        make_incident(1, "a"),
        make_incident(2, "b", "2019-01-01"),
        make_incident(3, "c", offense_category="Arson"),
    ]
    for warehouse, input_rows in ((source, rows), (target, rows[:2])):
        warehouse.table(RAW).replace(make_df("raw_incidents", *input_rows))
        build_star(warehouse, make_calendar(spark))
    parity = compare_targets(source, target, range(2023, 2024))
    assert (parity.source_fact_rows, parity.target_fact_rows) == (3, 2)
    assert to_multiset(parity.totals) == to_multiset(
        [(2023, "theft", 1, 1, True), (2023, "arson", 1, 0, False)]
    )


def test_transfer_is_not_published_on_row_count_mismatch(
    warehouse, tmp_path, monkeypatch
):
    transfer_raw(make_df("n int", (0,)), str(tmp_path / "stage"), warehouse)
    monkeypatch.setattr(
        "blotter.plans.transfer.export_rows",
        lambda df, stage: export_rows(df.limit(1), stage),
    )
    with pytest.raises(CountMismatchError, match="loaded 1 and skipped 0 of 2"):
        transfer_raw(make_df("n int", (1,), (2,)), str(tmp_path / "stage"), warehouse)
    assert warehouse.read(RAW).collect() == [(0,)]
