"""Case counts by status at the end of each period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.spines import DateSpine
from blotter.operators.grouping import latest_per_key


def count_cases_by_status(changes: DataFrame, spine: DateSpine) -> DataFrame:
    """Count incidents by latest status as of each date in ``spine``, for every status in the staged ``changes``.

    To avoid expanding incidents to every date, each yields one status transition per period in which it was updated.
    A transition decrements the previous status and increments the new one. A running sum over the spine gives the counts.
    """
    versions = changes.select("incident_id", "case_status", "updated_at", "change_id")
    versions = versions.withColumn(
        "as_of_date", spine.next_day(F.col("updated_at").cast("date"))
    )
    period_key = ["incident_id", "as_of_date"]
    latest_versions = latest_per_key(
        versions.dropna(subset=period_key), period_key, ["updated_at", "change_id"]
    )

    # Wrap in a struct to distinguish a null status from a missing previous version.
    status = F.struct("case_status")
    previous_status = F.lag(status).over(
        Window.partitionBy("incident_id").orderBy("as_of_date")
    )
    transitions = latest_versions.withColumns({"new": status, "old": previous_status})
    transitions = transitions.selectExpr(
        "as_of_date", "stack(2, new, 1L, old, -1L) AS (status, change)"
    ).dropna(subset="status")
    status_spine = changes.select("case_status").distinct()
    status_spine = status_spine.select(
        F.explode(spine.days()).alias("as_of_date"),
        "case_status",
        F.lit(0).alias("change"),
    )
    deltas = transitions.select("as_of_date", "status.case_status", "change").union(
        status_spine
    )
    deltas = deltas.groupBy("as_of_date", "case_status").agg(
        F.sum("change").alias("change")
    )
    running_total = F.sum("change").over(
        Window.partitionBy("case_status").orderBy("as_of_date")
    )
    return deltas.select(
        F.lit(spine.step).alias("step"),
        "as_of_date",
        "case_status",
        running_total.alias("incidents"),
    )
