"""Approximate aggregations, geospatial analysis, record linkage and predictions on the main feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import estimates, geography, linkage, predictions, wording
from blotter.plans.models import stage
from blotter.queries.common import COMPLETED_YEARS, read_downloads, read_staged
from blotter.sources.calendar import CALENDAR_YEARS

_TRAIN_CUTOFF = datetime(2025, 1, 1)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct address count per precinct and year, and across all years."""
    return estimates.estimate_distinct_addresses(
        read_staged(spark, data_dir), CALENDAR_YEARS
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the publication delay per category."""
    return estimates.estimate_lateness_quantiles(
        read_staged(spark, data_dir, "published_at")
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with at least 0.1% of all incidents, such as default values that skew maps."""
    return estimates.estimate_frequent_addresses(
        read_staged(spark, data_dir), share=0.001
    )


def incident_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and most frequent category for each 1/256-degree grid cell."""
    return geography.build_density_grid(read_staged(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge grid cells with at least twice the mean incident count into regions."""
    return geography.find_hotspots(read_staged(spark, data_dir))


def incident_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 12 incident cluster centroids, ignoring administrative boundaries."""
    return geography.find_cluster_centres(read_staged(spark, data_dir), count=12)


def repeat_address_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the other incidents at the same address in the preceding 30 days."""
    return linkage.count_repeats_at_address(
        read_staged(spark, data_dir, "row_id"), days=30
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that share a report number, or an address and offense within 15 minutes."""
    return linkage.find_duplicate_groups(
        read_staged(spark, data_dir, "row_id"), gap=timedelta(minutes=15)
    )


def offense_wording_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every offense description in both feeds to its canonical description."""
    extracts, run_log = read_downloads(spark, data_dir)
    staged_extracts = stage(extracts, ["row_id", "run_id"]).join(
        run_log, "run_id", "left"
    )
    return wording.canonicalize_descriptions(
        read_staged(spark, data_dir), staged_extracts
    )


def predict_missing_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a precinct for each geolocated incident that lacks one or was published in 2025 or later."""
    prediction = predictions.predict_precincts(
        read_staged(spark, data_dir, "row_id", "published_at"), _TRAIN_CUTOFF
    )
    return prediction.rows.select("row_id", "precinct", "predicted_precinct")


def predict_offense_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for incidents with a description that are uncategorized or published in 2025 or later."""
    return predictions.predict_categories(
        read_staged(spark, data_dir, "row_id", "published_at"), _TRAIN_CUTOFF
    ).rows


def forecast_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each precinct's monthly counts for 2025 from the prior ten years, alongside the actuals."""
    return predictions.forecast_months(
        read_staged(spark, data_dir), COMPLETED_YEARS[:-1]
    )
