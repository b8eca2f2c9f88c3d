"""Tests for row-level changes on unpartitioned and partitioned tables."""

import pytest
from pyspark.sql import functions as F

from blotter.operators.grouping import DuplicateKeyError
from blotter.operators.merge import (
    Merge,
    compact,
    delete_insert,
    insert,
    update_where,
    upsert,
)
from blotter.operators.schema_changes import SchemaChangeError
from blotter.warehouse import Partitioning, TableSpec
from tests.builders import make_df, stopped_before_publishing
from tests.comparison import to_multiset

SCHEMA = "id string, month int, value string"
SPEC = TableSpec("layer.things", Partitioning("part", "month"))
TARGET_ROWS = [("a", 1, "old"), ("b", 2, "old"), ("c", None, "old")]


@pytest.fixture(
    params=[TableSpec(SPEC.name), SPEC], ids=["in one piece", "partitioned"]
)
def table(request, warehouse):
    table = warehouse.table(request.param)
    table.replace(make_df(SCHEMA, *TARGET_ROWS))
    return table


def test_upsert_replaces_entire_rows_across_partitions(table):
    batch_df = make_df(
        SCHEMA,
        ("a", 2, None),
        ("c", 3, "new"),
        ("d", None, "new"),
        (None, 1, "unkeyed"),
    )
    for insert_count in (1, 0):
        assert upsert(table, batch_df, ["id"]) == Merge(
            set_aside=1, inserted=insert_count, matched=3 - insert_count
        )
        assert to_multiset(table.read()) == to_multiset(
            [("a", 2, None), ("b", 2, "old"), ("c", 3, "new"), ("d", None, "new")]
        )


def test_upsert_rewrites_only_partitions_with_matching_keys(warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_df(SCHEMA, *TARGET_ROWS))
    folders_before = dict(table.folders)
    upsert(table, make_df(SCHEMA, ("a", 1, "new"), ("d", 2, "new")), ["id"])
    assert {
        month for folder, month in folders_before.items() if folder in table.folders
    } == {2, None}


def test_upsert_supports_composite_keys(table):
    merge_stats = upsert(
        table,
        make_df(SCHEMA, ("a", 1, "new"), ("a", 2, "new"), ("c", None, "new")),
        ["id", "month"],
    )
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, "new"), ("a", 2, "new"), *TARGET_ROWS[1:]]
    )
    assert merge_stats == Merge(set_aside=1, inserted=1, matched=1)


def test_upsert_requires_ordering_to_deduplicate_keys(table):
    batch_df = make_df(f"{SCHEMA}, version int", ("a", 1, "z", 1), ("a", 1, "later", 2))
    with pytest.raises(DuplicateKeyError, match="'a'"):
        upsert(table, batch_df, ["id"])
    assert upsert(
        table, batch_df, ["id"], order=["version"], discard=["version"]
    ) == Merge(outranked=1, matched=1)
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, "later"), *TARGET_ROWS[1:]]
    )


def test_upsert_can_keep_newer_target_rows(table):
    upsert(
        table,
        make_df(SCHEMA, ("a", 5, "new"), ("b", 1, "late")),
        ["id"],
        order=["month"],
        keep_newer=True,
    )
    assert to_multiset(table.read()) == to_multiset([("a", 5, "new"), *TARGET_ROWS[1:]])


def test_delete_insert_keeps_duplicates_and_never_matches_null_keys(table):
    batch_rows = [("a", 1, "x"), ("a", 1, "x"), (None, 1, "x")]
    with stopped_before_publishing(SPEC):
        delete_insert(table, make_df(SCHEMA, *batch_rows), ["id"])
    assert to_multiset(table.warehouse.read(SPEC)) == to_multiset(TARGET_ROWS)
    for _ in range(2):
        delete_insert(table, make_df(SCHEMA, *batch_rows), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [*batch_rows, (None, 1, "x"), *TARGET_ROWS[1:]]
    )


@pytest.mark.parametrize(
    "policy, columns, first_two",
    [
        ("ignore", ["id", "month", "value"], [("a", 1, None), ("b", 2, "old")]),
        (
            "append_new_columns",
            ["id", "month", "value", "extra"],
            [("a", 1, None, 7), ("b", 2, "old", None)],
        ),
        ("sync_all_columns", ["id", "month", "extra"], [("a", 1, 7), ("b", 2, None)]),
    ],
)
def test_upsert_applies_schema_change_policy(table, policy, columns, first_two):
    upsert(
        table,
        make_df("extra int, MONTH bigint, id string", (7, 1, "a")),
        ["id"],
        on_schema_change=policy,
    )
    assert table.read().columns == columns
    assert (
        table.spark.table(table.name).select(columns).orderBy("id").take(2) == first_two
    )


def test_fail_policy_reports_added_and_missing_columns(table):
    with pytest.raises(
        SchemaChangeError,
        match=r"adds the columns \['extra'\] and lacks the columns \['value'\]",
    ):
        upsert(
            table,
            make_df("id string, month int, extra int", ("a", 1, 7)),
            ["id"],
            on_schema_change="fail",
        )
    assert to_multiset(table.read()) == to_multiset(TARGET_ROWS)


def test_re_adding_dropped_column_does_not_restore_old_values(table):
    upsert(
        table,
        make_df("id string, month int", ("a", 1)),
        ["id"],
        on_schema_change="sync_all_columns",
    )
    upsert(table, make_df(SCHEMA, ("a", 1, "new")), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, "new"), ("b", 2, None), ("c", None, None)]
    )


def test_insert_applies_schema_change_policy_and_compaction_merges_folders(table):
    insert(
        table,
        make_df("id string, month int", ("a", 1)),
        on_schema_change="sync_all_columns",
    )
    insert(table, make_df(SCHEMA, ("a", 1, "new")), marks={"step": 2})
    folder_count_before = len(table.folders)
    compact(table)
    assert (len(table.folders), table.marks) == (folder_count_before - 1, {"step": 2})
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, None)] * 2 + [("a", 1, "new"), ("b", 2, None), ("c", None, None)]
    )


def test_update_where_uses_pre_update_values_and_skips_null_conditions(table):
    update_where(
        table,
        F.col("month") < 2,
        {"month": F.col("month") + 1, "value": F.col("month")},
    )
    assert to_multiset(table.read()) == to_multiset([("a", 2, "1"), *TARGET_ROWS[1:]])
