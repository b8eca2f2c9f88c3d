"""Input readers and constants shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.layout import RAW
from blotter.plans.models import prefilter_by_years, stage
from blotter.sources.calendar import parse_calendar
from blotter.sources.inputs import get_input_location, read_input
from blotter.warehouse import Warehouse

# Queries use a fixed date instead of the system clock so that results are reproducible.
TODAY = date(2026, 1, 1)

REPORT_YEARS = range(2022, 2025)
REPORT_ROW_LIMIT = 20
COMPLETED_YEARS = range(2015, 2026)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract of the main feed."""
    return read_input(spark, data_dir, "raw_incidents")


def read_staged(
    spark: SparkSession,
    data_dir: str,
    *passthrough_cols: str,
    years: range | None = None
) -> DataFrame:
    """Read and stage the main feed, keeping the raw ``passthrough_cols``. ``years`` is a best-effort prefilter."""
    raw = read_raw(spark, data_dir)
    return stage(prefilter_by_years(raw, years) if years else raw, passthrough_cols)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change batches of new and corrected incidents."""
    return read_input(spark, data_dir, "incident_changes")


def read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the successive extracts of the second feed and their run log."""
    return read_input(spark, data_dir, "incident_extracts"), read_input(
        spark, data_dir, "extract_runs"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded API responses from the portal."""
    return read_input(spark, data_dir, "feed_pages")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar file and parse it into typed rows."""
    return parse_calendar(read_input(spark, data_dir, "calendar_lines"))


def create_warehouse_from_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the main feed as its raw table. Writes to it do not modify the input."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table(RAW).adopt(get_input_location(data_dir, "raw_incidents"))
    return warehouse
