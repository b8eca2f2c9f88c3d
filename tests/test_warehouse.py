"""Tests for table publishing and the scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from blotter.scratch import materialize, get_shared_folder
from blotter.warehouse import Partitioning, TableSpec
from tests.builders import make_df, stopped_before_publishing, write_parquet_file
from tests.comparison import to_multiset

UNPARTITIONED_SPEC = TableSpec("layer.plain")
PARTITIONED_SPEC = TableSpec("layer.by_tens", Partitioning("tens", "int(n div 10)"))


def make_numbers_df(*values):
    return make_df("n int", *zip(values))


def assert_table_values(warehouse, spec, *values):
    catalog_df = warehouse.spark.table(warehouse.catalog_name(spec.name))
    assert (
        to_multiset(warehouse.read(spec))
        == to_multiset(catalog_df)
        == to_multiset(zip(values))
    )


def test_replace_can_read_from_same_table(warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.replace(make_numbers_df(1, 2)) == 2
    original_df = table.read()
    table.replace(original_df.selectExpr("n + 1 AS n"))
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 2, 3)
    assert to_multiset(original_df) == to_multiset([(1,), (2,)])


def test_empty_table_preserves_schema_and_accepts_appends(warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.replace(make_numbers_df()) == 0
    assert_table_values(warehouse, UNPARTITIONED_SPEC)
    table.append(make_numbers_df(1))
    table.append(make_df("N int", (1,)))
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 1, 1)
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_df("other int", (1,)))


def test_failed_write_leaves_rows_and_metadata_unchanged(warehouse):
    warehouse.table(UNPARTITIONED_SPEC).replace(make_numbers_df(1), {"step": 1})
    with stopped_before_publishing(UNPARTITIONED_SPEC):
        warehouse.table(UNPARTITIONED_SPEC).replace(make_numbers_df(2), {"step": 2})
    with pytest.raises(Exception, match="halfway"):
        failing_df = warehouse.spark.range(8).selectExpr(
            "if(id < 7, 0, raise_error('halfway')) AS n"
        )
        warehouse.table(UNPARTITIONED_SPEC).replace(failing_df)
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 1)
    assert warehouse.table(UNPARTITIONED_SPEC).marks == {"step": 1}


def test_conflicting_write_is_rejected(warehouse):
    first_writer = warehouse.table(UNPARTITIONED_SPEC)
    second_writer = warehouse.table(UNPARTITIONED_SPEC)
    first_writer.replace(make_numbers_df(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_numbers_df(2))
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 1)


def test_partitioning_applies_to_small_tables_and_external_files(warehouse, tmp_path):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_numbers_df(1, 11))
    assert sorted(table.folders.values()) == [0, 1]
    table.adopt(
        str(
            Path(
                write_parquet_file(
                    tmp_path / "adopted" / "rows.parquet", "n int", (1,), (21,)
                )
            ).parent
        )
    )
    assert table.append(make_numbers_df(31)) == 1
    assert sorted(table.folders.values()) == [0, 2, 3]
    assert_table_values(warehouse, PARTITIONED_SPEC, 1, 21, 31)


def test_table_resolves_latest_version(warehouse, tmp_path):
    location = write_parquet_file(tmp_path / "rows.parquet", "n int", (1,))
    schema = make_numbers_df().schema
    for version_count in range(10):
        assert warehouse.table(UNPARTITIONED_SPEC).releases == version_count
        warehouse.table(UNPARTITIONED_SPEC).adopt(location, schema)


def test_partition_rewrite_preserves_files_of_other_partitions(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_numbers_df(1, 11, 21, None))
    untouched_folders = {
        folder for folder, partition in table.folders.items() if partition in (2, None)
    }
    table.rewrite(make_numbers_df(2, 22), partitions=[0, 1])
    assert_table_values(warehouse, PARTITIONED_SPEC, 2, 21, 22, None)
    assert untouched_folders < set(table.folders)
    table.overwrite_partitions(make_numbers_df(23, 31))
    assert_table_values(warehouse, PARTITIONED_SPEC, 2, 23, 31, None)
    assert (
        warehouse.spark.table(table.external_name)
        .filter("tens IS NULL OR tens = 3")
        .count()
        == 2
    )


def test_unused_folders_are_listed_but_not_deleted(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_numbers_df(5))
    table.replace(make_numbers_df(1, 11))
    table.overwrite_partitions(make_numbers_df(2))
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2 and all(
        Path(folder.removeprefix("file:")).is_dir() for folder in unused_folders
    )
    assert not any(
        active_folder.startswith(folder)
        for active_folder in table.folders
        for folder in unused_folders
    )


def test_external_files_are_never_modified(warehouse, tmp_path):
    external_file = Path(
        write_parquet_file(tmp_path / "it's mine.parquet", "n int", (1,))
    )
    original_bytes = external_file.read_bytes()
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.adopt(str(external_file))
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 1)
    table.append(make_numbers_df(2))
    assert_table_values(warehouse, UNPARTITIONED_SPEC, 1, 2)
    table.replace(make_numbers_df(3))
    assert external_file.read_bytes() == original_bytes
    assert not any(external_file.name in folder for folder in table.unused_folders())


def test_missing_table_and_invalid_name_raise_errors(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.read(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table(TableSpec("../elsewhere"))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(make_numbers_df(1))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
