"""Tests for dry-running an upsert under every schema change policy."""

from unittest.mock import patch

import pytest

from blotter.operators.merge import replace_keys
from blotter.operators.schema_changes import SchemaChangeError, SchemaPolicy
from blotter.plans import migration
from blotter.warehouse import TableSpec
from tests.builders import make_df
from tests.comparison import to_multiset

OLD = "id string, rows int, value string"
NEW = "extra int, ROWS bigint, id string"
TARGET_TABLE = (
    OLD,
    ("a", 1, "old"),
    ("b", None, "old"),
    ("b", None, "old"),
    (None, 3, None),
)
SOURCE_BATCH = (NEW, (7, 1, "a"), (7, 1, "a"), (None, 2, "c"), (8, None, None))
CASES = {
    "null and repeated keys": (TARGET_TABLE, SOURCE_BATCH),
    "empty batch": (TARGET_TABLE, (NEW,)),
    "no rows at all": ((OLD,), (NEW,)),
    "only members differ": (
        (
            "id string, place struct<x: int, y: int>",
            ("a", {"x": 1, "y": 2}),
            ("b", None),
        ),
        ("id string, place struct<z: int, x: int>", ("c", {"z": 3, "x": None})),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_dry_run_matches_standalone_upsert_for_each_policy(warehouse, case):
    target_df, batch_df = (make_df(*df_args) for df_args in CASES[case])
    report_df = migration.compare_schema_policies(
        warehouse, target_df, batch_df, ["id"]
    )
    expected = []
    for policy in SchemaPolicy:
        table = warehouse.table(TableSpec(f"alone.{policy}"))
        is_rejected = False
        table.replace(target_df)
        try:
            replace_keys(
                table, batch_df.select("id"), batch_df, on_schema_change=policy
            )
        except SchemaChangeError:
            is_rejected = True
        rows, dry_run_table = table.read().collect(), warehouse.table(
            TableSpec(f"rehearsal.{policy}")
        )
        assert (dry_run_table.schema, to_multiset(dry_run_table.read())) == (
            table.schema,
            to_multiset(rows),
        )
        for column in table.schema.names:
            expected.append(
                (
                    policy.value,
                    column,
                    is_rejected,
                    len(rows),
                    sum(row[column] is not None for row in rows),
                )
            )
    assert to_multiset(report_df) == to_multiset(expected)


def test_dry_run_merges_once_and_logs_rejected_schema_changes(warehouse, caplog):
    with patch.object(migration, "replace_keys", wraps=replace_keys) as merge_spy:
        report_df = migration.compare_schema_policies(
            warehouse, make_df(*TARGET_TABLE), make_df(*SOURCE_BATCH), ["id"]
        )
    assert merge_spy.call_count == 1 and not report_df.inputFiles()
    assert (
        "fail is unchanged: the batch adds the columns ['extra'] and lacks the columns ['value']"
        in caplog.text
    )
