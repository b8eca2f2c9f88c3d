"""Data quality checks, failure reports and reconciliations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import checks
from blotter.operators.compare import compare_counts
from blotter.plans import quality
from blotter.plans.build import build_star, read_check_relations
from blotter.plans.layout import FACT, RAW
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    build_dimension_rows,
    build_fact_rows,
    stage,
)
from blotter.plans.runs import get_latest_download
from blotter.plans.transfer import transfer_raw
from blotter.queries.common import (
    TODAY,
    read_calendar,
    read_changes,
    read_downloads,
    read_pages,
    read_raw,
    read_staged,
    create_warehouse_from_raw,
)
from blotter.queries.loads import fact_incremental_load
from blotter.scratch import new_scratch_location
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse


def _build_check_relations(spark: SparkSession, data_dir: str) -> checks.Relations:
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build_star(warehouse, read_calendar(spark, data_dir))
    return read_check_relations(warehouse)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each of the 20 declared checks after a full build."""
    return checks.count_failures(
        quality.declared_checks(TODAY), _build_check_relations(spark, data_dir)
    ).drop("severity")


def quality_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the declared checks, with a row count for each."""
    return checks.find_failing_values(
        quality.declared_checks(TODAY), _build_check_relations(spark, data_dir)
    ).drop("severity")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null incident ID or offense date, including the raw value for null dates."""
    staged_df = read_staged(spark, data_dir, "row_id", "offense_date AS raw_date")
    not_null_checks = [
        checks.not_null("staging", column) for column in ("incident_id", "offense_date")
    ]
    raw_value = F.when(F.col("column_name") == "offense_date", F.col("raw_date"))
    return checks.find_violations(staged_df, not_null_checks).select(
        "row_id", "column_name", raw_value.alias("raw_value")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate incident IDs with the number of distinct records for each."""
    return quality.find_duplicate_ids(read_staged(spark, data_dir, "row_id"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental fact table's foreign keys that are missing from the latest dimensions or the calendar."""
    latest_download = get_latest_download(*read_downloads(spark, data_dir))
    relations = {
        "fact": fact_incremental_load(spark, data_dir),
        "dim_date": read_calendar(spark, data_dir),
        "dim_location": build_dimension_rows(LOCATION, latest_download),
        "dim_offense": build_dimension_rows(OFFENSE, latest_download),
    }
    return checks.find_orphans(quality.foreign_key_checks(), relations).select(
        "incident_id", F.inline("missing")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose category is not theft, assault or robbery."""
    check = checks.accepted_values(
        "staging", "offense_category", ["theft", "assault", "robbery"]
    )
    violations = check.violations({"staging": read_staged(spark, data_dir, "row_id")})
    return violations.select("row_id", "incident_id", "offense_category")


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents dated after 1 January 2026, most of which have a mistyped year."""
    check = checks.not_future("staging", "offense_date", TODAY)
    staged_df = read_staged(
        spark, data_dir, years=range(TODAY.year, datetime.max.year + 1)
    )
    return check.violations({"staging": staged_df}).select(
        "incident_id", "offense_date"
    )


def check_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that violate a custom plausibility rule, with the rule's severity."""
    violations = checks.find_violations(
        read_staged(spark, data_dir, "row_id", "published_at"),
        quality.plausibility_rules(),
    )
    return violations.select("row_id", "incident_id", "rule_name", "severity")


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source received data in the week before 2 July 2026."""
    arrival_times = {
        "raw_incidents": read_raw(spark, data_dir).select("published_at"),
        "incident_changes": read_changes(spark, data_dir).select("landed_at"),
        "feed_pages": read_pages(spark, data_dir)
        .filter(F.col("http_status") == 200)
        .select("fetched_at"),
    }
    return checks.freshness(
        arrival_times, now=datetime(2026, 7, 2), max_age=timedelta(days=7)
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each layer's row count against the raw table."""
    raw_df = read_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: transfer_raw(raw_df, new_scratch_location(spark, "stage"), warehouse),
        lambda: warehouse.table(FACT).replace(build_fact_rows(stage(raw_df))),
    )
    fact_df = warehouse.read(FACT)
    return compare_counts(
        {
            "raw": raw_df,
            "staging": stage(raw_df),
            "fact": fact_df,
            "reloaded": warehouse.read(RAW),
            "distinct_ids": fact_df.select("incident_id").dropna().distinct(),
            "in_calendar": fact_df.join(
                read_calendar(spark, data_dir), "date_key", "left_semi"
            ),
        }
    )


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records, publish the rest and return each record's outcome."""
    classified_df = quality.publish_with_quarantine(
        Warehouse.temporary(spark), read_raw(spark, data_dir), TODAY
    )
    staged_df = stage(classified_df, ["row_id", "outcome", "copies"])
    return staged_df.select(
        "row_id", "incident_id", "offense_date", "outcome", "copies"
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct locations or offenses that share a surrogate key, across all downloads."""
    extracts, _ = read_downloads(spark, data_dir)
    return quality.find_key_collisions(stage(extracts))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each feed field before and after staging."""
    return quality.profile_columns(read_raw(spark, data_dir))
