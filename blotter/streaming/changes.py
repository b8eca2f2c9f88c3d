"""Streaming jobs that maintain tables from the change stream of new and corrected incidents.

Corrections can be years late and arrive out of order, so no job here uses a watermark: late data is never dropped,
and results are independent of micro-batch boundaries and arrival order. Each job returns the queries it started.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import elapsed, to_microseconds
from blotter.functions.keys import row_digest
from blotter.operators.grouping import latest_per_key
from blotter.operators.history import close_versions
from blotter.operators.joins import bloom_filter_by_keys
from blotter.operators.merge import delete_insert, replace_keys, upsert
from blotter.plans.fact_loads import FACT_KEY, LOOKBACK
from blotter.plans.layout import OFFENSE_MONTH, partition_by_month
from blotter.plans.models import build_fact_rows, stage_changes
from blotter.plans.snapshots import DELIVERY_TRACKED_COLUMNS
from blotter.sources.inputs import INCIDENT_FIELDS
from blotter.streaming.runner import start_append_stream, start_merge_stream
from blotter.warehouse import CommitMetadata, TableSpec, Warehouse

LIVE_FACT = TableSpec("live.fct_incidents", OFFENSE_MONTH)
VERSIONS = TableSpec("live.incident_versions")
LIVE_HISTORY = TableSpec("live.incident_history", partition_by_month("valid_from"))
DAILY_COUNTS = TableSpec("live.daily_category_counts")
COUNTED_INCIDENTS = TableSpec(
    "live.counted_incidents", partition_by_month("offense_date")
)
QUALITY_BY_DAY = TableSpec("live.quality_by_day")

_VERSION_ORDER = ("updated_at", "change_id")


def maintain_fact(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each incident into the fact table."""
    fact_table = warehouse.table(LIVE_FACT)

    def upsert_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        upsert(
            fact_table,
            batch_df,
            FACT_KEY,
            order=_VERSION_ORDER,
            keep_newer=True,
            marks=commit_metadata,
        )

    return [
        start_merge_stream(
            build_fact_rows(stage_changes(changes), _VERSION_ORDER),
            [(fact_table, upsert_batch)],
            every,
        )
    ]


def maintain_versions(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate incident versions and append the first occurrence of each.

    Duplicates can arrive at any time, so the state never expires. It stores a 32-byte digest per version, not the text.
    """
    version_columns = ["updated_at", "case_status", *INCIDENT_FIELDS]
    deduplicated_df = changes.select(
        *version_columns, row_digest(version_columns).alias("digest")
    ).dropDuplicates(["digest"])
    return [
        start_append_stream(
            deduplicated_df.drop("digest"), warehouse.table(VERSIONS), every
        )
    ]


def maintain_history(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain an SCD Type 2 history with one version per incident and update time.

    Only the incidents present in a micro-batch are recomputed.
    """
    history_table = warehouse.table(LIVE_HISTORY)
    versions_df = stage_changes(changes).dropna(subset="incident_id")
    versions_df = versions_df.selectExpr(
        *FACT_KEY,
        *DELIVERY_TRACKED_COLUMNS,
        "change_id",
        "updated_at AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
    )

    def rebuild_history(df: DataFrame) -> DataFrame:
        deduplicated_df = latest_per_key(df, [*FACT_KEY, "valid_from"], ["change_id"])
        return close_versions(deduplicated_df, FACT_KEY).select(df.columns)

    def merge_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        replace_keys(
            history_table,
            batch_df.select(*FACT_KEY).distinct(),
            batch_df,
            reconcile=rebuild_history,
            marks=commit_metadata,
        )

    return [start_merge_stream(versions_df, [(history_table, merge_batch)], every)]


def maintain_daily_counts(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Count each incident once, under the offense date and category of its latest version.

    A state table tracks each incident's current group, so a correction decrements the old group and increments
    the new one. The counts are written first because they depend on the state table as it was before the batch.
    """
    counts_table = warehouse.table(DAILY_COUNTS)
    state_table = warehouse.table(COUNTED_INCIDENTS)
    group_columns = ["offense_date", "offense_category"]

    def update_counts(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        previous_df = batch_df.limit(0)
        if state_table.exists:
            # Bloom filter false positives are harmless: their decrement and increment cancel out.
            previous_df = bloom_filter_by_keys(
                state_table.read(), batch_df.select(*FACT_KEY)
            )
        version = F.struct(*_VERSION_ORDER, *group_columns)
        candidates_df = previous_df.withColumn("old", version).unionByName(
            batch_df, allowMissingColumns=True
        )
        transitions_df = candidates_df.groupBy(*FACT_KEY).agg(
            F.max("old").alias("old"), F.max(version).alias("new")
        )
        deltas_df = transitions_df.selectExpr(
            "stack(2, old, -1L, new, 1L) AS (version, incidents)"
        )
        deltas_df = deltas_df.select(
            *(f"version.{name}" for name in group_columns), "incidents"
        ).dropna(subset="offense_date")
        if counts_table.exists:
            deltas_df = counts_table.read().unionByName(deltas_df)
        counts_table.replace(
            deltas_df.groupBy(*group_columns)
            .agg(F.sum("incidents").alias("incidents"))
            .filter("incidents > 0"),
            commit_metadata,
        )

    def upsert_state(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        upsert(
            state_table,
            batch_df,
            FACT_KEY,
            order=_VERSION_ORDER,
            keep_newer=True,
            marks=commit_metadata,
        )

    versions_df = (
        stage_changes(changes)
        .dropna(subset="incident_id")
        .select(*FACT_KEY, *_VERSION_ORDER, *group_columns)
    )
    return [
        start_merge_stream(
            versions_df,
            [(counts_table, update_counts), (state_table, upsert_state)],
            every,
        )
    ]


def maintain_quality_report(
    warehouse: Warehouse,
    changes: DataFrame,
    every: str | None = None,
    late_after: timedelta = LOOKBACK,
) -> list[StreamingQuery]:
    """Count invalid and late rows per update date. The state is one row per day; only changed days are written."""
    report_table = warehouse.table(QUALITY_BY_DAY)
    staged_df = stage_changes(changes).withColumn(
        "update_date", F.col("updated_at").cast("date")
    )
    daily_metrics_df = staged_df.groupBy("update_date").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("incident_id").isNull()).alias("null_ids"),
        F.count_if(F.col("offense_date").isNull()).alias("null_dates"),
        F.count_if(F.col("offense_date") > F.col("update_date")).alias("future_dates"),
        F.count_if(
            elapsed("offense_datetime", "updated_at") > to_microseconds(late_after)
        ).alias("late_rows"),
    )
    status_sql = "if(null_ids + null_dates + future_dates > 0, 'fail', if(late_rows > 0, 'warn', 'pass'))"

    def update_report(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        delete_insert(report_table, batch_df, ["update_date"], marks=commit_metadata)

    return [
        start_merge_stream(
            daily_metrics_df.withColumn("status", F.expr(status_sql)),
            [(report_table, update_report)],
            every,
            output_mode="update",
        )
    ]
