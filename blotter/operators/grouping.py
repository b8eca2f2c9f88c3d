"""Deduplicate and rank rows within groups. Groups are reduced before the shuffle, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import null_safe_join, bloom_filter_by_keys

_MAX_KEYS_IN_ERROR = 5
# The Bloom filter of duplicate keys is broadcast, so its bit array is capped at 4 MB.
_DUPLICATE_FILTER_WORDS_LOG2 = 19


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates and no ordering determines which row to keep."""


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the row with the greatest ``order`` values per ``key``. ``count_as`` adds each key's input row count."""
    count_cols = {count_as: F.count("*").alias(count_as)} if count_as else {}
    value_cols = [name for name in df.columns if name not in key and name not in order]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("_winner"), *count_cols.values()
    )
    return latest.select(*key, "_winner.*", *count_cols).select(
        *df.columns, *count_cols
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each ``key``. Without an ``order``, a duplicate key raises `DuplicateKeyError`."""
    if order:
        return latest_per_key(df, key, order)
    duplicates = (
        df.groupBy(*key).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > 1)
    )
    examples = duplicates.select(*key).orderBy(*key).take(_MAX_KEYS_IN_ERROR)
    if examples:
        raise DuplicateKeyError(
            f"{', '.join(key)} is repeated, for example {[tuple(row) for row in examples]}"
        )
    return df


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates like ``df.distinct()``, optimized for wide rows with a mostly unique ``key``.

    A row with a unique key cannot be a duplicate, so only its key hash is shuffled. A fixed-size Bloom filter selects
    the rest. Above about five million duplicate keys, false positives increase the shuffle but don't affect the result.

    ``df`` is scanned twice and its key columns a third time, so it should be materialized or cheap to compute.
    """
    # Sequential ids compress so well that Spark, sizing tasks by bytes, would put too many in one task. Hashes don't.
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    unique = bloom_filter_by_keys(
        hashed, duplicate_hashes, "left_anti", _DUPLICATE_FILTER_WORDS_LOG2
    ).drop("_hash")
    candidates = bloom_filter_by_keys(
        hashed, duplicate_hashes, "left_semi", _DUPLICATE_FILTER_WORDS_LOG2
    ).drop("_hash")
    return unique.union(candidates.distinct())


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values. Ties resolve to the smallest value, nulls last."""
    return F.min_by(
        value_col, F.struct(-F.col(count_col), F.col(value_col).isNull(), value_col)
    )


def top_rows(
    df: DataFrame, order: Sequence[str | Column], limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows overall, or per ``within`` group, with a 1-based ``position``.

    In both cases Spark applies the limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    if within:
        return df.withColumn("position", position).filter(F.col("position") <= limit)
    return df.orderBy(*order).limit(limit).withColumn("position", position)


def with_share(
    df: DataFrame,
    full_df: DataFrame,
    within: Sequence[str],
    measure: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: each row's ``measure`` divided by the total of its ``within`` group in ``full_df``."""
    totals = full_df.groupBy(*within).agg(F.sum(measure).alias("_total"))
    return (
        null_safe_join(df, totals, within)
        .withColumn(output_col, F.try_divide(measure, "_total"))
        .drop("_total")
    )
