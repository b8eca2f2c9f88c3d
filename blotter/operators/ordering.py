"""Order-dependent results that a plain window would compute in a single task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import time_bucket
from blotter.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id puts the partition number above this many bits of row number.
_ROW_BITS = 33
_MIN_RANGE_ROWS = 1_000
_MAX_RANGE_ROWS = 20_000_000


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column], name: str, ties: bool = True
) -> DataFrame:
    """Add ``name``, numbering all rows from 1 without gaps in the given ``order``.

    The rows are range-partitioned and numbered within their partitions; adding the size of all earlier
    partitions makes the numbers global. Pass ``ties=False`` if no two rows are equal in ``order``.
    """
    if ties:
        # Equal rows would all share one range. Their place in a file parts them, in the same way on every retry.
        # The file also spares the sampling of range bounds from computing the rows a second time.
        rows, size = materialize_with_metrics(rows, "unordered", rows=F.count("*"))
        # Ranges are sized by rows. Equal rows compress so well that sizing by bytes would gather them again.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        count = 1 + max(
            size["rows"] // _MAX_RANGE_ROWS,
            min(size["rows"] // _MIN_RANGE_ROWS, cores - 1),
        )
        placed = rows.withColumn("_place", F.col("_metadata.row_index"))
        ranges = placed.repartitionByRange(count, *order, "_place").drop("_place")
    else:
        ranges = rows.repartitionByRange(*order)
    ranges = ranges.sortWithinPartitions(*order)
    # Range bounds are sampled, so the numbers are written down before they are read twice.
    numbered = materialize(
        ranges.withColumn("_serial", F.monotonically_increasing_id()), "ordered"
    )
    numbered = numbered.withColumn("_range", F.shiftright("_serial", _ROW_BITS))

    # One row per range: some 100,000 for two trillion rows.
    sizes = numbered.groupBy("_range").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    offsets = sizes.select("_range", earlier.alias("_offset"))

    position = F.col("_offset") + F.col("_serial").bitwiseAND(2**_ROW_BITS - 1) + 1
    return numbered.join(F.broadcast(offsets), "_range").select(
        position.alias(name), *ranges.columns
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


# For each kind of running aggregate: how to compute it, and how to combine two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def add_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    aggregates: Mapping[str, tuple[str, str]],
    newest_first: bool = False,
    by_day: bool = True,
) -> DataFrame:
    """Add aggregates over all rows of the same ``key`` that come before each row in ``time`` order.

    ``aggregates`` maps each new column to ("sum", "min" or "max", input column). Before the first row, a sum
    is 0 and the others are null. ``rows`` must be unique and not null in ``key`` and ``time``.

    A busy key is split by day. One window runs within each day and a second one over the daily totals, so no
    task sees more than one day of a key, or more than one row per day of it.

    If no key is busy, pass ``by_day=False``: the daily totals would be about as many as the rows, and take three more
    shuffles. Times, which must have no zone, may then repeat; rows of the same time don't precede each other.
    """
    direction = F.desc if newest_first else F.asc
    if not by_day:
        in_time = Window.partitionBy(*key).orderBy(
            direction(time_bucket(time, timedelta.resolution))
        )
        earlier = in_time.rangeBetween(Window.unboundedPreceding, -1)
        results = {}
        for name, (kind, column) in aggregates.items():
            aggregate, combine = _RUNNING_AGGREGATES[kind]
            results[name] = combine(F.lit(None), aggregate(column).over(earlier))
        return rows.withColumns(results)

    rows = rows.withColumn("_day", F.col(time).cast("date"))
    days_before = (
        Window.partitionBy(*key)
        .orderBy(direction("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_day = (
        Window.partitionBy(*key, "_day")
        .orderBy(direction(time))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    daily, carried, so_far, results = [], [], {}, {}
    for name, (kind, column) in aggregates.items():
        aggregate, combine = _RUNNING_AGGREGATES[kind]
        daily.append(aggregate(column).alias(name))
        carried.append(aggregate(name).over(days_before).alias(name))
        so_far[f"_day_{name}"] = aggregate(column).over(same_day)
        results[name] = combine(F.col(name), F.col(f"_day_{name}"))

    carry = rows.groupBy(*key, "_day").agg(*daily).select(*key, "_day", *carried)
    # The window comes first, because its sort also serves the join.
    return (
        rows.withColumns(so_far)
        .join(carry, [*key, "_day"])
        .withColumns(results)
        .drop("_day", *so_far)
    )
