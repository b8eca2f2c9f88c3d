"""Versioned Parquet tables with atomic, manifest-based commits.

Overwriting Parquet in place corrupts the table if the job fails midway, and prevents the job from reading the rows it
replaces. Every write therefore goes to a new directory. Once the write completes, a small release manifest lists
the directories that now make up the table, and the table's catalog entry is pointed at them::

    <root>/marts/fct_incidents/data/<tag>/[month_key=202304/]part-*.parquet
    <root>/marts/fct_incidents/releases/00000007.json

A manifest also stores commit metadata (``marks``), such as the last run applied. Data and metadata become visible
atomically, which makes jobs safe to retry after a failure. Files are never deleted: `Table.unused_folders` lists what
a retention job may remove. Each table supports one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.literals import sql_name, sql_string
from blotter.scratch import new_scratch_location
from blotter.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]
# Commit metadata, or a callback that builds it from the number of rows written. If it raises, nothing is committed.
CommitMetadataSource = CommitMetadata | Callable[[int], CommitMetadata] | None
PartitionValues = Collection[int | None]


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column`` derived from ``expression``, an integer SQL expression over the table's columns.

    ``gather`` shuffles rows by partition before writing to avoid small files. The shuffle is not worth its cost for a
    low-cardinality expression.
    """

    column: str
    expression: str
    gather: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's ``layer.name`` and optional partitioning."""

    name: str
    partitioning: Partitioning | None = None


@dataclass(frozen=True)
class Release:
    """A committed snapshot of a table. ``folders`` maps each data path to its partition value."""

    tag: str
    schema: str
    partitioning: Partitioning | None
    folders: dict[str, int | None]
    marks: dict[str, Any]

    @classmethod
    def from_json(cls, text: str) -> "Release":
        fields = json.loads(text)
        if partitioning := fields["partitioning"]:
            fields["partitioning"] = Partitioning(
                partitioning["column"],
                partitioning["expression"],
                partitioning["gather"],
            )
        return cls(**fields)


class Warehouse:
    """A build target with a root directory and one catalog namespace per layer, named ``prefix`` + layer."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._layers: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls(
            spark,
            new_scratch_location(spark, "warehouse"),
            prefix=f"tmp_{uuid4().hex[:8]}_",
        )

    def table(self, spec: TableSpec) -> "Table":
        """Open a table at its latest release. The table does not have to exist yet."""
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest release of a table."""
        return self.table(spec).read()

    def tables(self) -> list["Table"]:
        """List all committed tables under the root."""
        table_names = [
            f"{layer}.{name}"
            for layer in files.list_names(self.spark, self.root)
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
            if layer.isidentifier() and name.isidentifier()
        ]
        return [
            table
            for name in table_names
            if (table := self.table(TableSpec(name))).exists
        ]

    def catalog_name(self, name: str) -> str:
        """Validate ``layer.name`` and return its prefixed catalog name, for use in ``spark.table`` and SQL."""
        if not re.fullmatch(r"\w+\.\w+", self.prefix + name, re.ASCII):
            raise ValueError(f"{self.prefix + name!r} is not of the form layer.table")
        return self.prefix + name

    def create_namespace(self, name: str) -> None:
        """Create the namespace for ``layer.name`` if it does not exist."""
        namespace = self.catalog_name(name).split(".")[0]
        layer = name.split(".")[0]
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {sql_string(f'{self.root}/{layer}')}"
            )
            self._layers.add(layer)

    def create_view(self, name: str, query: str) -> None:
        """Atomically create or replace the view ``layer.name``."""
        self.create_namespace(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")


class Table:
    """A snapshot of a table taken when it was opened, plus any later writes made through this instance.

    A write fails without committing if another job has committed to the table in the meantime.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.catalog_name(spec.name)
        self.location = f"{warehouse.root}/{spec.name.replace('.', '/')}"
        self._number = self._count_releases()
        self._release = None
        if self._number:
            self._release = Release.from_json(
                files.read_text(self.spark, self._note(self._number))
            )

    @property
    def exists(self) -> bool:
        return self._release is not None

    @property
    def releases(self) -> int:
        """The number of committed releases."""
        return self._number

    @property
    def marks(self) -> CommitMetadata:
        return self._release.marks if self._release else {}

    @property
    def external_name(self) -> str:
        """The name of this release's external table, which backs the ``name`` view."""
        return f"{self.name}__{self._published().tag}"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._published().schema)

    @property
    def is_partitioned(self) -> bool:
        return self.exists and self._release.partitioning is not None

    @property
    def folders(self) -> Mapping[str, int | None]:
        """A mapping from each data path to its partition value."""
        return self._release.folders if self._release else {}

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the whole table, or only the directories containing ``partitions``. Later writes don't affect the result."""
        return self.spark.read.schema(self._published().schema).parquet(
            *self._folders_of(partitions)
        )

    def count_by_partition(self, df: DataFrame) -> dict[int | None, int]:
        """Count the rows of ``df`` per table partition. An unpartitioned table has the single partition None."""
        partition_sql = (
            self._release.partitioning.expression
            if self.is_partitioned
            else "int(NULL)"
        )
        return dict(df.groupBy(F.expr(partition_sql)).count().collect())

    def replace(self, df: DataFrame, marks: CommitMetadataSource = None) -> int:
        """Overwrite the table's data and commit metadata. Return the number of rows written."""
        new_paths, row_count = self._write(df, self.spec.partitioning)
        self._publish(
            df.schema,
            self.spec.partitioning,
            new_paths,
            _resolve_metadata(marks, row_count),
        )
        return row_count

    def rewrite(
        self,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        marks: CommitMetadataSource = None,
    ) -> int:
        """Replace the rows returned by ``read(partitions)`` with ``df``, retaining the data in other directories."""
        if not self.exists:
            return self.replace(df, marks)
        partitioning = self.spec.partitioning or self._release.partitioning
        retained_paths = {} if partitions is None else self._folders_outside(partitions)
        # Migrate retained data to the declared partitioning if it differs. An adopted single file is also rewritten,
        # because the catalog cannot register it alongside directories.
        if retained_paths and (
            partitioning != self._release.partitioning
            or files.is_file(self.spark, next(iter(retained_paths)))
        ):
            retained_paths, _ = self._write(
                self.spark.read.schema(self.schema).parquet(*retained_paths),
                partitioning,
            )
        new_paths, row_count = self._write(df, partitioning)
        self._publish(
            df.schema,
            partitioning,
            retained_paths | new_paths,
            {**self.marks, **_resolve_metadata(marks, row_count)},
        )
        return row_count

    def append(self, df: DataFrame, marks: CommitMetadataSource = None) -> int:
        """Append ``df`` without modifying existing rows. Its columns must match the table's."""
        return self.rewrite(self._conform(df), (), marks)

    def overwrite_partitions(
        self, df: DataFrame, marks: CommitMetadata | None = None
    ) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.is_partitioned:
            raise ValueError(f"{self.name} is not partitioned")
        df = self._conform(df)
        new_paths, row_count = self._write(df, self._release.partitioning)
        retained_paths = self._folders_outside(set(new_paths.values()))
        self._publish(
            df.schema,
            self._release.partitioning,
            retained_paths | new_paths,
            {**self.marks, **(marks or {})},
        )
        return row_count

    def adopt(self, path: str, schema: StructType | None = None) -> None:
        """Reset the table to point at externally written Parquet files, without copying or modifying them."""
        schema = schema or self.spark.read.parquet(path).schema
        self._publish(schema, None, {files.qualify_path(self.spark, path): None}, {})

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier releases and failed jobs. Call only while no job is writing to the table."""
        unused_paths = []
        parent_dirs = {path.rpartition("/")[0] for path in self.folders}
        for tag in files.list_names(self.spark, f"{self.location}/data"):
            path = f"{self.location}/data/{tag}"
            candidates = self._list_partitions(path) if path in parent_dirs else [path]
            unused_paths += [
                candidate for candidate in candidates if candidate not in self.folders
            ]
        return unused_paths

    def register(self) -> None:
        """Point the table's catalog entry at this release.

        The entry is a view over an external table, so readers switch between releases atomically. The view exposes
        only the data columns and hides the partition columns.
        """
        release = self._published()
        external_name = self.external_name
        create_sql = f"CREATE TABLE IF NOT EXISTS {external_name} ({release.schema}) USING parquet"
        self.warehouse.create_namespace(self.spec.name)
        if len(release.folders) == 1 and not release.partitioning:
            self.spark.sql(f"{create_sql} LOCATION {sql_string(*release.folders)}")
            self.warehouse.create_view(self.spec.name, f"SELECT * FROM {external_name}")
            return
        partition_columns = [
            "_folder_no",
            *([release.partitioning.column] if release.partitioning else []),
        ]
        partition_ddl = ", ".join(f"{column} INT" for column in partition_columns)
        self.spark.sql(
            f"{create_sql} PARTITIONED BY ({partition_ddl}) LOCATION {sql_string(f'{self.location}/data')}"
        )
        partition_clauses = [
            _partition_clause(dict(zip(partition_columns, (index, value))), path)
            for index, (path, value) in enumerate(release.folders.items())
        ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {external_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        data_columns = ", ".join(map(sql_name, self.schema.names))
        self.warehouse.create_view(
            self.spec.name, f"SELECT {data_columns} FROM {external_name}"
        )

    def _published(self) -> Release:
        if not self.exists:
            raise FileNotFoundError(
                f"{self.name} has not been built in {self.warehouse.root}"
            )
        return self._release

    def _note(self, release_number: int) -> str:
        return f"{self.location}/releases/{release_number:08d}.json"

    def _count_releases(self) -> int:
        """Find the latest release number by exponential search.

        Manifests are numbered consecutively, so this needs few lookups even after many streaming commits.
        """

        def is_missing(release_number: int) -> bool:
            return not files.exists(self.spark, self._note(release_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders_of(self, partitions: PartitionValues | None) -> list[str]:
        if partitions is None or (partitions and not self.is_partitioned):
            return list(self.folders)
        return [path for path, value in self.folders.items() if value in partitions]

    def _folders_outside(self, partitions: PartitionValues) -> dict[str, int | None]:
        excluded_paths = set(self._folders_of(partitions))
        return {
            path: value
            for path, value in self.folders.items()
            if path not in excluded_paths
        }

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists:
            return df
        table_schema = self.schema
        if sorted(map(str.lower, df.columns)) != sorted(
            map(str.lower, table_schema.names)
        ):
            raise ValueError(
                f"{self.name} has the columns {table_schema.names}, not {df.columns}"
            )
        return df.to(table_schema)

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None
    ) -> tuple[dict[str, int | None], int]:
        output_dir = f"{self.location}/data/{uuid4().hex[:12]}"
        if partitioning:
            df = df.withColumn(partitioning.column, F.expr(partitioning.expression))
            if partitioning.gather:
                # Unlike a plain repartition, a rebalance splits a skewed partition across multiple tasks.
                df = df.hint("rebalance", partitioning.column)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.parquet(
            output_dir, partitionBy=partitioning.column if partitioning else None
        )
        row_count = observation.get["rows"]
        if partitioning:
            return self._list_partitions(output_dir), row_count
        return ({output_dir: None} if row_count else {}), row_count

    def _list_partitions(self, path: str) -> dict[str, int | None]:
        values = {
            name: name.partition("=")[2]
            for name in files.list_names(self.spark, path)
            if "=" in name
        }
        return {
            f"{path}/{name}": None if value == _NULL_PARTITION else int(value)
            for name, value in values.items()
        }

    def _publish(
        self,
        schema: StructType,
        partitioning: Partitioning | None,
        paths: dict[str, int | None],
        marks: CommitMetadata,
    ) -> None:
        release = Release(
            uuid4().hex[:12],
            schema.toNullable().toDDL(),
            partitioning,
            paths,
            dict(marks),
        )
        files.create_text(
            self.spark, self._note(self._number + 1), json.dumps(asdict(release))
        )
        previous_release, self._release, self._number = (
            self._release,
            release,
            self._number + 1,
        )
        self.register()
        if previous_release:
            # Dropping an external table removes only its catalog entry, not its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}__{previous_release.tag}")


def _resolve_metadata(marks: CommitMetadataSource, rows_written: int) -> CommitMetadata:
    return marks(rows_written) if callable(marks) else marks or {}


def _partition_clause(values: Mapping[str, int | None], path: str) -> str:
    partition_spec = ", ".join(
        f"{column} = {'NULL' if value is None else value}"
        for column, value in values.items()
    )
    return f"PARTITION ({partition_spec}) LOCATION {sql_string(path)}"
