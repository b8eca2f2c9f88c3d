"""Approximate reports using mergeable sketches. Each needs one scan, and shuffle size is independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.models import filter_by_years
from blotter.plans.quality import publication_delay_micros

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch that tracks M items overcounts by less than this factor times N / M.
_FREQUENT_ITEMS_ERROR = 3.5
# Pre-merge the scan tasks' sketches into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_distinct_addresses(staged: DataFrame, years: range) -> DataFrame:
    """Estimate distinct addresses per precinct and year, plus a per-precinct rollup with a null year."""
    rows = filter_by_years(staged, years).dropna(subset=["precinct", "street_address"])
    yearly_sketches = rows.groupBy(
        "precinct", F.year("offense_date").alias("year")
    ).agg(
        F.count("*").alias("incidents"),
        F.hll_sketch_agg("street_address", _HLL_LOG_REGISTERS).alias("sketch"),
    )
    return yearly_sketches.groupingSets(
        [["precinct", "year"], ["precinct"]], "precinct", "year"
    ).agg(
        F.sum("incidents").alias("incidents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
    )


def estimate_lateness_quantiles(
    staged: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the publication delay per category, in whole seconds."""
    delays = staged.select(
        "offense_category", publication_delay_micros().alias("lateness")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.expr("lateness div 1000000"), probabilities, _QUANTILE_ACCURACY
    )
    summary = delays.groupBy("offense_category").agg(
        F.count("lateness").alias("incidents"), quantiles.alias("seconds")
    )
    percentile_cols = (
        F.col("seconds")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    )
    return summary.filter("incidents > 0").select(
        "offense_category", "incidents", *percentile_cols
    )


def estimate_frequent_addresses(staged: DataFrame, share: float) -> DataFrame:
    """Return every address with at least ``share`` of all incidents, and none with less than half of that.

    The sketch is sized to overcount by less than ``share / 4``, and the filter threshold is ``0.75 * share``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    addresses = staged.select("street_address").dropna()
    partial_sketches = addresses.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        F.expr(
            f"approx_top_k_accumulate(street_address, {max_items_tracked}) AS sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows, since Spark cannot build a sketch from it.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_incidents"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
        "total_incidents",
    )
    items = items.toDF("street_address", "estimated_incidents", "total_incidents")
    return items.filter(
        F.col("estimated_incidents") >= 0.75 * share * F.col("total_incidents")
    )
