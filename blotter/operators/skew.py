"""Handle data skew explicitly in the query plan, regardless of the session's adaptive query execution settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import get_shuffle_partitions

# The list of hot keys is broadcast, so its size is capped. A key beyond the cap has under 1 / _HOT_KEYS of the rows.
_HOT_KEYS = 10_000
_ROWS_PER_PART = 500


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Compute ``rows.join(table, key, how)``, salting the join key to handle skew in ``rows``.

    The rows of each hot key are distributed across salt buckets by the hash of ``spread_by``, and that key's rows in
    ``table`` are replicated to every bucket. Null keys never match but are salted in the same way. ``table``
    should have few rows per key. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The key columns of ``rows`` are scanned twice, so ``rows`` should be materialized or cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    key_counts = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > _ROWS_PER_PART)
    )
    hot_buckets = F.least(
        F.ceil(F.col("_rows") / _ROWS_PER_PART),
        F.lit(2 * get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys = key_counts.orderBy(F.desc("_rows"), *key).limit(_HOT_KEYS)
    hot_keys = F.broadcast(
        hot_keys.select(F.struct(*key).alias("_hot_key"), hot_buckets.alias("_parts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.struct(*key) == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_parts")

    num_buckets = F.coalesce("_parts", F.lit(1))
    salted = with_salt(rows, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def split_hot_keys(
    rows: DataFrame, key: Sequence[str], more_than: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a hot key and the rest, which include all null keys.

    Hot keys are the most frequent keys whose row count exceeds ``more_than``. ``rows`` is scanned for the count
    and again for each output, so it should be materialized or cheap to compute.
    """
    key_counts = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > more_than)
    )
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("_rows"), *key).limit(_HOT_KEYS).select(*key)
    )
    return rows.join(hot_keys, list(key), "left_semi"), rows.join(
        hot_keys, list(key), "left_anti"
    )
