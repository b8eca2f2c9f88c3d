"""Aggregate reports on incident counts.

Reports accept either staged rows or the stored star schema from `read_stored_incidents`. The star schema is already
typed and supports partition pruning by month. Staged rows need no build step and cannot fan out on a key collision.
"""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.spines import DateSpine
from blotter.operators.grouping import drop_duplicate_rows, top_rows, with_share
from blotter.operators.ordering import add_global_row_number
from blotter.operators.planning import add_pushdown_barrier
from blotter.plans.layout import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_OFFENSE,
    FACT,
    partition_of_month,
)
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    STAGING_SQL,
    filter_by_years,
    build_dimension_rows,
    build_fact_rows,
    join_star,
    stage,
)
from blotter.scratch import materialize
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse

WEEKDAYS = tuple(day.name.lower() for day in calendar.Day)
TEXT_ATTRIBUTES = (
    "offense_description",
    "offense_category",
    "street_address",
    "ward",
    "precinct",
    "council_district",
)


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("incidents"))


def yearly_totals(
    staged: DataFrame, years: range, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count incidents per year and non-null category, optionally also grouping by ``group_cols``."""
    return _count_by(
        filter_by_years(staged, years).dropna(subset="offense_category"),
        *group_cols,
        "year",
        "offense_category",
    )


def read_stored_incidents(
    warehouse: Warehouse, years: range | None = None, quarter: int | None = None
) -> DataFrame:
    """Read the fact table joined to its dimensions. The result includes every staging column.

    If ``years`` or ``quarter`` is given, filter on the date dimension and read only the matching month partitions.
    """
    fact = warehouse.table(FACT)
    dates = warehouse.read(DIM_DATE)
    month_partitions = None
    if years is not None:
        dates = dates.filter(F.col("year").isin(list(years)))
    if quarter is not None:
        dates = dates.filter(F.col("quarter") == quarter)
    if (years, quarter) != (None, None):
        month_rows = dates.selectExpr("date_key div 100").dropna().distinct().collect()
        month_partitions = {partition_of_month(month) for (month,) in month_rows}
    dimensions = warehouse.read(DIM_LOCATION), warehouse.read(DIM_OFFENSE)
    star = join_star(
        fact.read(month_partitions),
        dates,
        *dimensions,
        undated=month_partitions is None,
    )
    return star.withColumn("offense_date", F.col("offense_datetime").cast("date"))


def read_yearly_totals(
    warehouse: Warehouse, years: range, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `yearly_totals` from the stored star schema, taking the year from the date dimension."""
    categorized = read_stored_incidents(warehouse, years).dropna(
        subset="offense_category"
    )
    return categorized.groupBy(*group_cols, "year", "offense_category").agg(
        F.sum("incident_count").alias("incidents")
    )


def quarter_review(warehouse: Warehouse, year: int, quarter: int) -> DataFrame:
    """Compare each category's incident count in a quarter with the same quarter of the prior year.

    Counts are broken down by ward, precinct, description, hour, and whether any location is known. Six months of
    the fact table are read in a single scan.
    """
    breakdowns = {
        "ward": F.col("ward"),
        "precinct": F.col("precinct"),
        "offense_description": F.col("offense_description"),
        "hour": F.hour("offense_datetime").cast("string"),
        "location": F.when(
            F.coalesce(*LOCATION.natural_key).isNull(), "none"
        ).otherwise("known"),
    }
    incidents = read_stored_incidents(
        warehouse, range(year - 1, year + 1), quarter
    ).withColumns(breakdowns)
    unpivoted = incidents.unpivot(
        ["offense_category", "year", "incident_count"],
        list(breakdowns),
        "breakdown",
        "member",
    )
    counts = unpivoted.groupBy("breakdown", "member", "offense_category").agg(
        *(
            F.sum(
                F.when(F.col("year") == target_year, F.col("incident_count")).otherwise(
                    0
                )
            ).alias(name)
            for name, target_year in (
                ("incidents", year),
                ("prior_incidents", year - 1),
            )
        )
    )
    counts = materialize(counts, "review")
    return with_share(
        counts,
        counts,
        ["breakdown", "offense_category"],
        "incidents",
        "share_of_category",
    )


def yearly_report(
    totals: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` yearly totals with their ``position``, ordered by year, then count descending."""
    return top_rows(
        totals, ["year", F.desc("incidents"), "offense_category"], limit, group_cols
    )


def count_slice(
    staged: DataFrame, category: str, ward: str, year: int, quarter: int
) -> DataFrame:
    """Count the incidents for a single category, ward and quarter."""
    in_quarter = F.trunc("offense_date", "quarter") == date(year, 3 * quarter - 2, 1)
    return _count_by(
        staged.filter(
            (F.col("ward") == ward)
            & (F.col("offense_category") == category)
            & in_quarter
        )
    )


def largest_yearly_changes(
    staged: DataFrame, category: str, years: range, limit: int
) -> DataFrame:
    """Return the precincts and years with the largest absolute year-over-year change for a category."""
    filtered = filter_by_years(
        staged.filter(F.col("offense_category") == category).dropna(subset="precinct"),
        years,
    )
    counts = filtered.groupBy("precinct").pivot("year", list(years)).count().fillna(0)
    stack_args = ", ".join(f"{year}, `{year}`, `{year - 1}`" for year in years[1:])
    changes = counts.selectExpr(
        "precinct",
        f"stack({len(years) - 1}, {stack_args}) AS (year, incidents, prior_incidents)",
    )
    changes = changes.withColumn(
        "yoy_change", F.col("incidents") - F.col("prior_incidents")
    )
    top_changes = top_rows(
        changes, [F.abs("yoy_change").desc(), "precinct", "year"], limit
    )
    return top_changes.select("position", *changes.columns)


def hourly_totals(staged: DataFrame) -> DataFrame:
    """Count incidents per hour of day and category."""
    timestamped = add_pushdown_barrier(staged, "offense_datetime").dropna(
        subset="offense_datetime"
    )
    return _count_by(
        timestamped, F.hour("offense_datetime").alias("hour_of_day"), "offense_category"
    )


def unlocated_share(staged: DataFrame) -> DataFrame:
    """Return the count and share of incidents whose ward, precinct and district are all null."""
    is_missing_location = F.coalesce("ward", "precinct", "council_district").isNull()
    counts = staged.agg(
        F.count_if(is_missing_location).alias("incidents"),
        F.count("*").alias("all_incidents"),
    )
    return counts.withColumn("share", F.try_divide("incidents", "all_incidents"))


def description_shares(staged: DataFrame, category: str | None = None) -> DataFrame:
    """Return each description's incident count and share of its category, optionally for one ``category`` only."""
    category_filter = (
        F.col("offense_category").isNotNull()
        if category is None
        else F.col("offense_category") == category
    )
    counts = _count_by(
        staged.filter(category_filter), "offense_category", "offense_description"
    )
    return with_share(
        counts, counts, ["offense_category"], "incidents", "share_of_category"
    )


def category_spellings(raw: DataFrame) -> DataFrame:
    """Count the incidents and distinct raw spellings for each cleaned category."""
    spelling_counts = _count_by(raw, "offense_category")
    cleaned = spelling_counts.selectExpr(
        f"{STAGING_SQL['offense_category']} AS category",
        "offense_category",
        "incidents",
    )
    totals = cleaned.groupBy("category").agg(
        F.sum("incidents"), F.count("offense_category")
    )
    return totals.toDF("offense_category", "incidents", "raw_spellings")


def column_averages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the mean of each column as ``avg_<column>``."""
    return df.agg(*(F.avg(name).alias(f"avg_{name}") for name in columns))


def weekday_pivot(staged: DataFrame, years: range) -> DataFrame:
    """Pivot each category's incident counts by day of week and add the weekend-to-workday ratio."""
    counts = _count_by(
        filter_by_years(staged, years),
        "offense_category",
        F.weekday("offense_date").alias("weekday"),
    )
    pivoted = (
        counts.groupBy("offense_category")
        .pivot("weekday", list(range(len(WEEKDAYS))))
        .sum("incidents")
    )
    ratio = F.expr(
        f"try_divide({' + '.join(WEEKDAYS[5:])}, {' + '.join(WEEKDAYS[:5])})"
    )
    return (
        pivoted.fillna(0)
        .toDF("offense_category", *WEEKDAYS)
        .withColumn("weekend_ratio", ratio)
    )


def unpivot_attributes(
    staged: DataFrame, attributes: Sequence[str] = TEXT_ATTRIBUTES
) -> DataFrame:
    """Unpivot to one row per record and attribute, keeping nulls. Records are deduplicated before the unpivot."""
    deduplicated = drop_duplicate_rows(
        staged.select("row_id", "incident_id", *attributes), ["row_id"]
    )
    return deduplicated.unpivot(
        ["row_id", "incident_id"], list(attributes), "attribute_name", "attribute_value"
    )


def daily_series(staged: DataFrame, years: range, trailing_days: int = 7) -> DataFrame:
    """Return each precinct's incident count for every day in ``years``, with a rolling sum.

    The window runs over daily counts, so its size depends on the date range, not the number of incidents.
    """
    filtered = filter_by_years(staged.dropna(subset="precinct"), years)
    counts = _count_by(filtered, "precinct", F.col("offense_date").alias("full_date"))
    days = DateSpine(date(years[0], 1, 1), date(years[-1], 12, 31)).days()
    # Summing the counts, rather than selecting distinct precincts, lets Spark reuse them and avoid a second scan.
    precincts = (
        counts.groupBy("precinct")
        .agg(F.sum("incidents").alias("total"))
        .filter("total > 0")
    )
    spine = precincts.select(
        "precinct", F.explode(days).alias("full_date"), F.lit(0).alias("incidents")
    )
    series = (
        counts.unionByName(spine)
        .groupBy("precinct", "full_date")
        .agg(F.sum("incidents").alias("incidents"))
    )
    trailing_window = (
        Window.partitionBy("precinct")
        .orderBy("full_date")
        .rowsBetween(1 - trailing_days, 0)
    )
    return series.withColumn(
        f"incidents_{trailing_days}d", F.sum("incidents").over(trailing_window)
    )


def totals_cube(staged: DataFrame, years: range) -> DataFrame:
    """Compute row counts and exact distinct incident counts over a cube of year, precinct and category.

    A distinct count in this cube shuffles every ID eight times. An ID that appears in only one cell adds exactly
    one to each rollup of that cell, so those IDs are pre-aggregated. Only the few multi-cell IDs enter the cube.
    """
    cube_cols = ["year", "precinct", "offense_category"]
    id_counts = _count_by(filter_by_years(staged, years), "incident_id", *cube_cols)
    in_multiple_cells = (
        F.count("incident_id").over(Window.partitionBy("incident_id")) > 1
    )
    cells = id_counts.withColumn(
        "spread_id", F.when(in_multiple_cells, F.col("incident_id"))
    ).groupBy(*cube_cols, "spread_id")
    cells = cells.agg(
        F.sum("incidents").alias("incidents"), F.count("incident_id").alias("ids")
    )
    totals = cells.cube(*cube_cols).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("incidents").alias("incidents"),
        F.expr(
            "sum(if(spread_id IS NULL, ids, 0)) + count(DISTINCT spread_id) AS distinct_incidents"
        ),
    )
    return totals.select("total_level", *cube_cols, "incidents", "distinct_incidents")


def top_addresses(staged: DataFrame, limit: int) -> DataFrame:
    """Return each precinct's top addresses by incident count, with their share of the precinct total."""
    counts = _count_by(
        staged.dropna(subset=["precinct", "street_address"]),
        "precinct",
        "street_address",
    )
    ranked = top_rows(
        counts, [F.desc("incidents"), "street_address"], limit, within=["precinct"]
    )
    ranked = ranked.select("precinct", "position", "street_address", "incidents")
    return with_share(ranked, counts, ["precinct"], "incidents", "share_of_precinct")


def build_sorted_extract(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Number the star schema rows with a date dimension match, by year descending, then precinct and category."""
    # Materialize the dimensions so Spark knows their size and can avoid shuffling the fact rows if they are small.
    locations, offenses = run_concurrently(
        raw.sparkSession,
        lambda: materialize(build_dimension_rows(LOCATION, raw), "locations"),
        lambda: materialize(build_dimension_rows(OFFENSE, raw), "offenses"),
    )
    star = join_star(
        build_fact_rows(stage(raw)), dates, locations, offenses, undated=False
    )
    sort_directions = {
        "year": F.desc_nulls_last,
        "precinct": F.asc_nulls_last,
        "offense_category": F.asc_nulls_last,
        "offense_datetime": F.desc_nulls_last,
        "incident_id": F.asc_nulls_last,
    }
    sort_order = [direction(name) for name, direction in sort_directions.items()]
    return add_global_row_number(star.select(*sort_directions), sort_order, "position")
