"""Transfer tables between warehouses through Parquet files in a staging folder."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from blotter.functions.literals import column_named
from blotter.operators.conversion import convert_or_reject
from blotter.operators.schema_changes import conform_to_schema
from blotter.warehouse import CommitMetadata, Table

log = logging.getLogger(__name__)


class CountMismatchError(RuntimeError):
    """Raised when the loaded and skipped row counts do not add up to the source row count."""


def validate_row_counts(
    source_count: int, loaded_count: int, skipped_count: int
) -> None:
    """Raise `CountMismatchError` unless every source row was either loaded or skipped."""
    if loaded_count + skipped_count != source_count:
        raise CountMismatchError(
            f"loaded {loaded_count} and skipped {skipped_count} of {source_count} rows"
        )


@dataclass(frozen=True)
class CopyResult:
    """Load result. ``rejects`` holds each skipped row's ``bad_column`` and JSON ``row``; None if none were skipped."""

    loaded: int
    skipped: int
    rejects: DataFrame | None


def export_rows(df: DataFrame, stage_dir: str) -> str:
    """Write ``df`` to a new subfolder of ``stage_dir`` and return its path. Previous exports are preserved."""
    location = f"{stage_dir.rstrip('/')}/export-{uuid4().hex[:12]}"
    df.write.parquet(location)
    return location


def _try_cast_sql(wanted: DataType, value: str) -> str:
    type_sql = StructType().add("value", wanted).toDDL().removeprefix("value ")
    return f"try_cast({value} AS {type_sql})"


class ParquetStage:
    """Staged Parquet files whose columns may differ in number, order and case.

    A column's type must be consistent within a location but may differ between locations.
    """

    def __init__(self, spark: SparkSession, locations: Sequence[str]):
        self._sources = [
            spark.read.option("mergeSchema", True).parquet(location)
            for location in locations
        ]
        self._union = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            self._sources,
        )

    @property
    def schema(self) -> StructType:
        """The merged schema of all files, with each column widened to a common type."""
        return self._union.schema

    def create_table(self, table: Table) -> None:
        """Create or replace ``table`` as an empty table with the merged schema."""
        log.info(
            "%s: creating with the columns %s", table.name, self.schema.simpleString()
        )
        table.replace(self._union.limit(0))

    def copy_into(
        self, table: Table, replace: bool = False, expected_rows: int | None = None
    ) -> CopyResult:
        """Append the files to ``table`` by column name, skipping rows that cannot be cast to the target schema.

        With ``replace``, the table's schema and data are replaced atomically, so readers never see it empty mid-load.
        If the staged row count does not match ``expected_rows``, the load fails and the table is left unchanged.
        """
        schema = self.schema if replace else table.schema
        target_types = {field.name.lower(): field.dataType for field in schema}
        valid_dfs, rejected_dfs = [], []
        for source_df in self._sources:
            conversions = {
                field.name: partial(_try_cast_sql, target_type)
                for field in source_df.schema
                if (target_type := target_types.get(field.name.lower(), field.dataType))
                != field.dataType
            }
            valid_df = source_df
            if conversions:
                valid_df, invalid_df = convert_or_reject(source_df, conversions)
                row_json = F.to_json(F.struct(*map(column_named, source_df.columns)))
                rejected_dfs.append(
                    invalid_df.select("bad_column", row_json.alias("row"))
                )
            valid_dfs.append(conform_to_schema(valid_df, schema))

        rejects = reduce(DataFrame.union, rejected_dfs) if rejected_dfs else None
        skipped_count = rejects.count() if rejected_dfs else 0

        def validate_before_commit(loaded_count: int) -> CommitMetadata:
            if expected_rows is not None:
                validate_row_counts(expected_rows, loaded_count, skipped_count)
            return {}

        combined_df = reduce(DataFrame.union, valid_dfs)
        loaded_count = (
            table.replace(combined_df, validate_before_commit)
            if replace
            else table.append(combined_df, validate_before_commit)
        )
        log.info(
            "%s: loaded %d rows, skipped %d", table.name, loaded_count, skipped_count
        )
        return CopyResult(
            loaded_count, skipped_count, rejects if skipped_count else None
        )
