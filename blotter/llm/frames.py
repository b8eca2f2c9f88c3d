"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.scratch import new_scratch_location, scratch_scope
from blotter.session import limit_arrow_batches, get_shuffle_partitions

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, columns, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def batch_from_rows(schema: pa.Schema, rows: Sequence[tuple]) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from row tuples."""
    return record_batch(schema, *(zip(*rows) if rows else [[]] * len(schema)))


def add_columns(
    df: DataFrame,
    input_col: Column,
    output_schema: pa.Schema,
    func: Callable[[pa.Array], Sequence],
    slice_size: int = 4 << 20,
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from ``input_col``, without a shuffle.

    Only ``input_col`` is sent to Python, where ``func`` receives about ``slice_size`` bytes per call.
    """

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in ragged.iter_releasing_memory(batches):
            for row_slice in ragged.slices_by_size(values, slice_size):
                yield record_batch(
                    output_schema, *func(values[row_slice])
                ).to_struct_array()

    limit_arrow_batches(df.sparkSession)
    # Mark the UDF nondeterministic, or Spark would duplicate the call in every downstream filter on its result.
    udf = F.arrow_udf(
        compute_columns, from_arrow_schema(output_schema)
    ).asNondeterministic()
    result_col = f"result_{uuid4().hex}"
    computed = df.withColumn(result_col, udf(input_col))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def unpack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the caller's columns from the ``row`` struct and append ``extra_columns``."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {name: F.col("row")[name] for name in field_names} | extra_columns
    return df.select(*(column.alias(name) for name, column in columns.items()))


def unit_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def rank_in_groups(df: DataFrame, ties: Sequence[Column]) -> DataFrame:
    """Add a zero-based ``rank`` within each ``group``, ordered by ``place``, and the group size as ``group_rows``.

    ``group`` must be non-null and ``place`` uniformly distributed from 0 to 1. Each group is range-partitioned on
    ``place`` into slices, which are ranked independently and then offset by the row count of the preceding slices.
    This avoids processing a whole group in one task.
    """
    df = df.withColumn(
        "slice", F.floor(F.col("place") * (2 * get_shuffle_partitions(df.sparkSession)))
    )
    group_window = Window.partitionBy("group")
    slice_counts = df.groupBy("group", "slice").count()
    offsets = slice_counts.select(
        "group",
        "slice",
        (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(group_window).alias("group_rows"),
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("group", "slice").orderBy("place", *ties)
    )
    ranked = df.join(offsets, ["group", "slice"]).withColumn(
        "rank", F.col("earlier") + rank_in_slice - 1
    )
    return ranked.drop("slice", "earlier")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each write's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_job(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` in shared scratch storage and delete its intermediate and shuffle files."""
    location = new_scratch_location(spark, label)
    with scratch_scope(spark), freeing_shuffles(spark):
        result = job()
        result.write.parquet(location)
    return spark.read.schema(result.schema).parquet(location)
