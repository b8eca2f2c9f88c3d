"""Queries that run each streaming job until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.inputs import SCHEMAS, get_input_location
from blotter.streaming import changes, pages
from blotter.streaming.runner import await_all, read_landing
from blotter.warehouse import TableSpec, Warehouse


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], list[StreamingQuery]],
    result: TableSpec,
    source: str = "incident_changes",
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    await_all(
        job(
            warehouse,
            read_landing(spark, get_input_location(data_dir, source), SCHEMAS[source]),
        )
    )
    return warehouse.read(result)


def stream_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with the latest version of each streamed incident."""
    return _run_stream_to_completion(
        spark, data_dir, changes.maintain_fact, changes.LIVE_FACT
    )


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated incident versions from the change stream."""
    return _run_stream_to_completion(
        spark, data_dir, changes.maintain_versions, changes.VERSIONS
    )


def stream_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts by day and category, updated as corrections arrive."""
    return _run_stream_to_completion(
        spark, data_dir, changes.maintain_daily_counts, changes.DAILY_COUNTS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late-arriving rows in the change stream by update date."""
    return _run_stream_to_completion(
        spark, data_dir, changes.maintain_quality_report, changes.QUALITY_BY_DAY
    )


def stream_incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed incident's history, with late-arriving versions in the correct order."""
    return _run_stream_to_completion(
        spark, data_dir, changes.maintain_history, changes.LIVE_HISTORY
    ).drop("change_id")


def stream_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records from all valid feed pages."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        pages.maintain_staged_records,
        pages.STAGED_RECORDS,
        source="feed_pages",
    )
