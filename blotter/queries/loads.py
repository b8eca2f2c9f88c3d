"""Load strategies for the fact table and the records each strategy misses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_key_sql
from blotter.operators.compare import differing_rows
from blotter.operators.grouping import latest_per_key
from blotter.plans import deliveries, fact_loads, growing_star, load_audit, quality
from blotter.plans.fact_loads import FACT_KEY
from blotter.plans.layout import FACT
from blotter.plans.migration import compare_schema_policies
from blotter.plans.models import stage_changes
from blotter.plans.runs import Run, list_downloads, get_latest_download
from blotter.queries.common import read_changes, read_downloads, read_raw, read_staged
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse


def _replay_and_read_fact(
    spark: SparkSession, data_dir: str, **options: bool
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(warehouse, *read_downloads(spark, data_dir), **options)
    return warehouse.read(FACT)


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting each download with a seven-day lookback from the latest stored incident."""
    return _replay_and_read_fact(spark, data_dir)


def fact_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally loaded fact table, with a full refresh on flagged runs."""
    return _replay_and_read_fact(spark, data_dir, refresh_when_flagged=True)


def fact_incremental_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally loaded fact table, with the watermark capped so future dates cannot advance it."""
    return _replay_and_read_fact(spark, data_dir, capped=True)


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load audit log with source row outcomes and offense snapshot changes for each run."""
    warehouse = Warehouse.temporary(spark)
    load_audit.replay_audited_loads(warehouse, *read_downloads(spark, data_dir))
    return load_audit.read_load_log(warehouse).drop("run_at")


def star_incremental_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dimensions after loading the star schema incrementally, with each row's first run and usage."""
    warehouse = Warehouse.temporary(spark)
    growing_star.replay_star_loads(warehouse, *read_downloads(spark, data_dir))
    return growing_star.count_dimension_usage(warehouse)


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving incidents each incremental run missed because they fell outside the lookback window."""
    extracts, run_log = read_downloads(spark, data_dir)
    loads = fact_loads.replay_fact_loads(Warehouse.temporary(spark), extracts, run_log)
    return fact_loads.find_missed_rows(extracts, loads)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the incrementally loaded fact table and a rebuild from the latest download."""
    latest_download = get_latest_download(*read_downloads(spark, data_dir))
    return fact_loads.detect_drift(
        fact_incremental_load(spark, data_dir), latest_download
    )


def future_date_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the uncapped and capped incremental loads to show the data loss caused by future dates."""
    uncapped_df, capped_df = run_concurrently(
        spark,
        lambda: fact_incremental_load(spark, data_dir),
        lambda: fact_incremental_capped(spark, data_dir),
    )
    return differing_rows(uncapped_df, capped_df).withColumnsRenamed(
        {"left_rows": "plain_rows", "right_rows": "capped_rows"}
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incidents captured by lookback windows of 1 to 90 days."""
    return quality.lookback_coverage(
        read_staged(spark, data_dir, "row_id", "published_at"), (1, 3, 7, 14, 30, 90)
    )


def fact_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after loading the first download and overwriting recent months from the latest one."""
    warehouse = Warehouse.temporary(spark)
    extracts, run_log = read_downloads(spark, data_dir)
    downloads = list_downloads(extracts, run_log) or [
        (Run(datetime.min), extracts.limit(0))
    ]
    for run, download in (downloads[0], downloads[-1]):
        fact_loads.overwrite_recent_months(warehouse, download, run)
    return warehouse.read(FACT).withColumn(
        "month_key", F.expr(month_key_sql("offense_datetime"))
    )


def _merge_and_read_fact(
    spark: SparkSession, data_dir: str, new_column: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    fact_loads.load_fact(warehouse, read_raw(spark, data_dir))
    deliveries.merge_deliveries(
        warehouse, read_changes(spark, data_dir), carry=[new_column]
    )
    return warehouse.read(FACT)


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed's fact table after upserting all change batches, with the batch that last wrote each row."""
    return _merge_and_read_fact(spark, data_dir, "last_batch_no")


def schema_append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed's fact table after upserting change batches that add a ``case_status`` column."""
    return _merge_and_read_fact(spark, data_dir, "case_status")


def fact_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed's fact table after a delete+insert by incident for each change batch, keeping duplicates."""
    warehouse = Warehouse.temporary(spark)
    deliveries.start_unkeyed_fact(warehouse, read_raw(spark, data_dir))
    deliveries.delete_insert_deliveries(warehouse, read_changes(spark, data_dir))
    return warehouse.read(FACT)


def fact_append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed's fact table after appending each change batch once."""
    warehouse = Warehouse.temporary(spark)
    deliveries.start_unkeyed_fact(warehouse, read_raw(spark, data_dir))
    deliveries.append_deliveries(warehouse, read_changes(spark, data_dir))
    return warehouse.read(FACT)


def schema_change_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare schema evolution policies on an upsert that adds ``case_status`` and omits ``street_address``."""
    target_df = read_staged(spark, data_dir, "row_id").select(
        *FACT_KEY, "offense_datetime", "street_address", "row_id"
    )
    target_df = latest_per_key(
        target_df.dropna(subset="incident_id"), FACT_KEY, ["row_id"]
    ).drop("row_id")
    order_by = ["updated_at", "change_id"]
    batch_df = stage_changes(read_changes(spark, data_dir)).select(
        *FACT_KEY, "offense_datetime", "case_status", *order_by
    )
    batch_df = latest_per_key(
        batch_df.dropna(subset="incident_id"), FACT_KEY, order_by
    ).drop(*order_by)
    return compare_schema_policies(
        Warehouse.temporary(spark), target_df, batch_df, FACT_KEY
    )
