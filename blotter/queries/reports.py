"""Reports that aggregate the main feed's incidents by time, location and offense."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.spines import DateSpine
from blotter.plans import reports
from blotter.plans.backlog import count_cases_by_status
from blotter.plans.models import build_fact_rows, stage_changes
from blotter.queries.common import (
    COMPLETED_YEARS,
    REPORT_ROW_LIMIT,
    REPORT_YEARS,
    read_changes,
    read_raw,
    read_staged,
)
from blotter.sources.calendar import CALENDAR_YEARS


def incidents_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 sorted rows of the main report: incident counts by year and category for 2022 to 2024."""
    totals = reports.yearly_totals(
        read_staged(spark, data_dir, years=REPORT_YEARS), REPORT_YEARS
    )
    return reports.yearly_report(totals, REPORT_ROW_LIMIT).drop("position")


def incidents_in_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count burglaries in ward 5 in Q3 2023."""
    staged_df = read_staged(spark, data_dir, years=range(2023, 2024))
    return reports.count_slice(
        staged_df, category="burglary", ward="5", year=2023, quarter=3
    )


def precinct_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest year-over-year changes in precinct assault counts."""
    return reports.largest_yearly_changes(
        read_staged(spark, data_dir), "assault", COMPLETED_YEARS, limit=10
    )


def incidents_by_hour_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour of day and category."""
    return reports.hourly_totals(read_staged(spark, data_dir))


def incidents_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of incidents with no administrative location."""
    return reports.unlocated_share(read_staged(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by category and description, with each description's share of its category."""
    return reports.description_shares(read_staged(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and distinct raw spellings for each normalized category."""
    return reports.category_spellings(read_raw(spark, data_dir))


def fact_column_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the fact table's numeric columns."""
    return reports.column_averages(
        build_fact_rows(read_staged(spark, data_dir)),
        ["latitude", "longitude", "incident_count"],
    )


def category_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's incident counts by day of week and compare weekends with weekdays."""
    return reports.weekday_pivot(read_staged(spark, data_dir), CALENDAR_YEARS)


def incident_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's six string attributes into attribute-value rows."""
    return reports.unpivot_attributes(read_staged(spark, data_dir, "row_id"))


def precinct_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by precinct for every day from 2015 to 2025, with a trailing seven-day total."""
    return reports.daily_series(read_staged(spark, data_dir), COMPLETED_YEARS)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of totals and subtotals by year, precinct and category."""
    return reports.totals_cube(read_staged(spark, data_dir), CALENDAR_YEARS)


def top_addresses_per_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses by incident count in each precinct."""
    return reports.top_addresses(read_staged(spark, data_dir), limit=10)


def case_backlog_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change feed incidents by case status at the end of each week and month in the first half of 2026."""
    changes_df = stage_changes(read_changes(spark, data_dir))
    end_date = date(2026, 6, 30)
    weekly_counts = count_cases_by_status(
        changes_df, DateSpine(date(2026, 1, 4), end_date, "week")
    )
    return weekly_counts.union(
        count_cases_by_status(
            changes_df, DateSpine(date(2026, 1, 31), end_date, "month")
        )
    )
