"""Compare two DataFrames, or successive snapshots of one dataset."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ under null-safe comparison. Both inputs must have one row per key.

    The ``before`` and ``after`` structs hold the full row from each side, or null if that side lacks the key.
    """
    row = F.struct(*before.columns)
    joined = before.select(*key, row.alias("before")).join(
        after.select(*key, row.alias("after")), list(key), "full"
    )
    return joined.filter(~F.col("before").eqNullSafe(F.col("after")))


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two sides, with both counts."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    counts = combined.groupBy(left.columns).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )
    return counts.filter("left_rows <> right_rows")


def diff_snapshots(
    snapshots: DataFrame, key: Sequence[str], index_col: str, num_snapshots: int
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full snapshots.

    ``index_col`` numbers the snapshots from 0 without gaps. Each output row has the later snapshot's index, a
    ``change_type``, and the new values (the last known values for a delete). Exact duplicates are dropped, so a
    key's window holds at most one row per snapshot. All snapshots are compared in one pass.
    """
    value_cols = [
        name for name in snapshots.columns if name != index_col and name not in key
    ]
    window = Window.partitionBy(*key).orderBy(index_col)
    index = F.col(index_col)
    row = F.struct(*value_cols)
    is_inserted = F.lag(index_col, default=-1).over(window) != index - 1
    is_updated = (index > 0) & ~row.eqNullSafe(F.lag(row).over(window))
    is_deleted_next = F.lead(index_col, default=num_snapshots).over(window) != index + 1

    events = F.array(
        F.when(is_inserted, "inserted").when(is_updated, "updated"),
        F.when(is_deleted_next, "deleted"),
    )
    flagged = snapshots.distinct().withColumn("_changes", events)
    changes = flagged.select(
        "*", F.posexplode("_changes").alias("_step", "change_type")
    ).dropna(subset="change_type")
    return changes.select(
        (index + F.col("_step")).alias(index_col), *key, "change_type", *value_cols
    )


def compare_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named relation and compare them with the first, which serves as the baseline."""
    counts = reduce(
        DataFrame.union,
        (df.agg(F.lit(name), F.count("*")) for name, df in relations.items()),
    )
    counts = counts.toDF("relation", "row_count")
    # The collected list is small: one entry per relation.
    collected = counts.agg(
        F.collect_list(F.struct("relation", "row_count")).alias("counts"),
        F.max(
            F.when(F.col("relation") == next(iter(relations)), F.col("row_count"))
        ).alias("baseline"),
    )
    return collected.select(F.inline("counts"), "baseline").selectExpr(
        "relation",
        "row_count",
        "row_count - baseline AS difference",
        "row_count = baseline AS matches",
    )
