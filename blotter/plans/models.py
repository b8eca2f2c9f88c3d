"""Models that transform raw text into staging rows, then into a star schema with one fact and three dimensions.

The staging and fact models are plain projections, so neither requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.cleaning import clean_text_sql, number_sql, timestamp_sql
from blotter.functions.dates import date_key
from blotter.functions.geo import is_valid_coordinate
from blotter.functions.keys import CURRENT_KEY_FORMAT, KeyFormat
from blotter.functions.literals import column_named
from blotter.operators.dimensions import Dimension
from blotter.operators.planning import add_pushdown_barrier
from blotter.sources.inputs import CREATED_AT_FIELD, INCIDENT_FIELDS, RECORD_ID_FIELD

LOCATION = Dimension("location", ("ward", "precinct", "council_district"))
OFFENSE = Dimension("offense", ("offense_category", "offense_description"))

# Maps each staging column to its SQL expression over the raw fields.
STAGING_SQL = {
    "incident_id": "incident_number",
    "offense_date": f"CAST({timestamp_sql('offense_date')} AS DATE)",
    "offense_datetime": timestamp_sql("offense_date"),
    "offense_description": clean_text_sql("offense_description"),
    "offense_category": clean_text_sql("offense_category"),
    "latitude": number_sql("latitude", zero_is_missing=True),
    "longitude": number_sql("longitude", zero_is_missing=True),
    "street_address": clean_text_sql("street_address"),
    "ward": clean_text_sql("ward"),
    "precinct": clean_text_sql("precinct"),
    "council_district": clean_text_sql("council_district"),
}

FACT_COLUMNS = (
    "incident_id",
    "date_key",
    "location_key",
    "offense_key",
    "offense_datetime",
    "latitude",
    "longitude",
    "street_address",
    "incident_count",
)


def with_row_id(raw: DataFrame) -> DataFrame:
    """Return ``raw`` with a ``row_id`` that is shared by duplicates of a record and increases with filing order.

    Rows loaded from portal pages have no ``row_id``, so it is derived from the portal's creation time and record id.
    """
    if "row_id" in raw.columns:
        return raw
    portal_cols = [
        column_named(name)
        for name in (CREATED_AT_FIELD, RECORD_ID_FIELD)
        if name in raw.columns
    ]
    return raw.withColumn(
        "row_id", F.concat_ws(" ", *portal_cols, F.hex(F.xxhash64(*INCIDENT_FIELDS)))
    )


def staging_columns(extra_cols: Sequence[str] = ()) -> list[str]:
    """Return the staging select list, followed by the raw columns or SQL expressions in ``extra_cols``."""
    return [*(f"{sql} AS {name}" for name, sql in STAGING_SQL.items()), *extra_cols]


def stage(raw: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Cast and clean raw incidents. No rows are dropped; unparseable values become null."""
    return raw.selectExpr(staging_columns(extra_cols))


def stage_changes(changes: DataFrame) -> DataFrame:
    """Stage change records, keeping their case status and ordering columns."""
    return stage(
        changes,
        [
            f"{clean_text_sql('case_status')} AS case_status",
            "batch_no",
            "updated_at",
            "change_id",
        ],
    )


def prefilter_by_years(raw: DataFrame, years: range) -> DataFrame:
    """Drop raw rows that cannot fall within ``years`` before the more expensive date parsing.

    A parseable date starts with its year or a space, so this predicate can be pushed down to Parquet.
    """
    raw_date = F.col("offense_date")
    return raw.filter(
        raw_date.between(f"{years[0]:04d}", f"{years[-1]:04d}~")
        | raw_date.startswith(" ")
    )


def filter_by_years(staged: DataFrame, years: range) -> DataFrame:
    """Filter staged rows to ``years`` and add a ``year`` column."""
    with_year = add_pushdown_barrier(staged, "offense_date").withColumn(
        "year", F.year("offense_date")
    )
    return with_year.filter(F.col("year").between(years[0], years[-1]))


def filter_valid_coordinates(staged: DataFrame) -> DataFrame:
    """Keep staged rows whose latitude and longitude are both non-null and in range."""
    return add_pushdown_barrier(staged, "latitude", "longitude").filter(
        is_valid_coordinate()
    )


def build_dimension_rows(
    dimension: Dimension, raw: DataFrame, key_format: KeyFormat = CURRENT_KEY_FORMAT
) -> DataFrame:
    """Build a dimension from raw incidents, deduplicating first so that only distinct raw values are cleaned."""
    return dimension.build(stage(raw.dropDuplicates(dimension.natural_key)), key_format)


def build_fact_rows(staged: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per staged row, computing surrogate keys inline."""
    return _select_fact_columns(
        staged.select("*", LOCATION.key(), OFFENSE.key()), extra_cols
    )


def build_fact_rows_by_lookup(
    staged: DataFrame, locations: DataFrame, offenses: DataFrame
) -> DataFrame:
    """Build one fact row per staged row, looking up surrogate keys in the given dimensions."""
    return _select_fact_columns(
        OFFENSE.look_up_key(LOCATION.look_up_key(staged, locations), offenses), ()
    )


def _select_fact_columns(with_keys: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    fact = with_keys.withColumns(
        {"date_key": date_key("offense_date"), "incident_count": F.lit(1)}
    )
    return fact.select(*FACT_COLUMNS, *extra_cols)


def join_star(
    fact: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    offenses: DataFrame,
    undated: bool = True,
) -> DataFrame:
    """Join the fact table to its dimensions. Rows with no date dimension match are kept only if ``undated`` is set.

    There is no broadcast hint: dirty source data inflates the dimensions, so Spark picks the join strategy by size.
    """
    dates = dates.select("date_key", "full_date", "year", "quarter", "is_weekend")
    star = fact.join(dates, "date_key", "left" if undated else "inner")
    star = star.join(locations, LOCATION.key_name, "left").join(
        offenses, OFFENSE.key_name, "left"
    )
    return star.select(
        *fact.columns, *dates.columns[1:], *LOCATION.natural_key, *OFFENSE.natural_key
    )
