"""Star schema queries: staging, dimensions, the fact table and full builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.planning import add_pushdown_barrier
from blotter.plans.build import (
    LOG_SUMMARY_COLUMNS,
    build_star,
    run_full_build,
    read_build_log,
    read_star,
    replay_gated_builds,
)
from blotter.plans.layout import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_OFFENSE,
    FACT,
    KEY_CROSSWALK,
    RAW,
)
from blotter.plans.migration import build_with_legacy_keys, migrate_keys
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    build_dimension_rows,
    build_fact_rows,
)
from blotter.plans.parity import compare_targets
from blotter.plans.reports import (
    quarter_review,
    build_sorted_extract,
    read_yearly_totals,
    yearly_report,
)
from blotter.plans.transfer import transfer_raw
from blotter.queries.common import (
    REPORT_ROW_LIMIT,
    REPORT_YEARS,
    TODAY,
    read_calendar,
    read_downloads,
    read_raw,
    read_staged,
    create_warehouse_from_raw,
)
from blotter.scratch import new_scratch_location
from blotter.session import run_concurrently
from blotter.sources.calendar import (
    CALENDAR_YEARS,
    make_calendar_for_years,
    read_calendar_csv,
    write_calendar_csv,
)
from blotter.warehouse import TableSpec, Warehouse


def _write_and_read(spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = Warehouse.temporary(rows.sparkSession).table(spec)
    table.replace(rows)
    return table.read()


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw incidents after type casting and cleaning."""
    return read_staged(spark, data_dir)


def calendar_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the calendar seed file."""
    return _write_and_read(DIM_DATE, read_calendar(spark, data_dir))


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a calendar CSV for incident years outside the standard calendar and read it back."""
    years_df = add_pushdown_barrier(
        read_staged(spark, data_dir).select(F.year("offense_date").alias("year")),
        "year",
    )
    location = new_scratch_location(spark, "calendar")
    write_calendar_csv(
        make_calendar_for_years(
            years_df.filter(~F.col("year").isin(list(CALENDAR_YEARS)))
        ),
        location,
    )
    return read_calendar_csv(spark, location)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension table, with one row and surrogate key per ward, precinct and district."""
    return _write_and_read(
        DIM_LOCATION, build_dimension_rows(LOCATION, read_raw(spark, data_dir))
    )


def dim_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offense dimension table, with one row and surrogate key per category and description."""
    return _write_and_read(
        DIM_OFFENSE, build_dimension_rows(OFFENSE, read_raw(spark, data_dir))
    )


def sequential_offense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offense dimension with sequential integer IDs in natural key order."""
    return OFFENSE.build_numbered(read_staged(spark, data_dir))


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full fact table, with one row per raw row."""
    return _write_and_read(FACT, build_fact_rows(read_staged(spark, data_dir)))


def fact_by_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with legacy surrogate keys looked up in the dimension tables."""
    warehouse = Warehouse.temporary(spark)
    build_with_legacy_keys(warehouse, read_raw(spark, data_dir))
    return warehouse.read(FACT)


def surrogate_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the star schema's surrogate keys and return the legacy-to-current crosswalk for downstream consumers."""
    warehouse = Warehouse.temporary(spark)
    raw_df = read_raw(spark, data_dir)
    build_with_legacy_keys(warehouse, raw_df)
    migrate_keys(warehouse, raw_df)
    return warehouse.read(KEY_CROSSWALK)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate every layer, then read back the star schema."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    run_full_build(warehouse, read_calendar(spark, data_dir), TODAY)
    return read_star(warehouse)


def star_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main report from the data marts by joining the fact table to its dimensions."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build_star(warehouse, read_calendar(spark, data_dir))
    return yearly_report(read_yearly_totals(warehouse, REPORT_YEARS), REPORT_ROW_LIMIT)


def star_quarter_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard comparing Q3 2023 with Q3 2022 from the star schema tables."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    build_star(warehouse, read_calendar(spark, data_dir))
    return quarter_review(warehouse, year=2023, quarter=3)


def warehouse_gated_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quality-gated build on each download and return the log of published and blocked builds."""
    warehouse = Warehouse.temporary(spark)
    replay_gated_builds(
        warehouse, *read_downloads(spark, data_dir), read_calendar(spark, data_dir)
    )
    return read_build_log(warehouse).select(*LOG_SUMMARY_COLUMNS)


def second_target_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly totals between a source warehouse and a target built from its export."""
    source = create_warehouse_from_raw(spark, data_dir)
    target = Warehouse.temporary(spark)
    calendar_df = read_calendar(spark, data_dir)

    def build_target() -> None:
        transfer_raw(source.read(RAW), new_scratch_location(spark, "stage"), target)
        build_star(target, calendar_df)

    run_concurrently(spark, build_target, lambda: build_star(source, calendar_df))
    return compare_targets(source, target, REPORT_YEARS).totals


def star_sorted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a globally sorted, row-numbered extract of incidents that match a calendar row."""
    return build_sorted_extract(
        read_raw(spark, data_dir), read_calendar(spark, data_dir)
    )
