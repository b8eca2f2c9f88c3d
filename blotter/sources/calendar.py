"""Generate the date dimension for a date range or load it from CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_attributes
from blotter.operators.planning import add_pushdown_barrier

# Years covered by the standard calendar.
CALENDAR_YEARS = range(2015, 2031)

# CSV column names and types, in file order.
_COLUMN_TYPES = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month_num": "int",
    "month_name": "string",
    "day_of_month": "int",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
    "week_of_year": "int",
}
# Required format for each type. The CSV reader alone would also accept dates such as 2023-1-4.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "boolean": "(?i:true|false)",
    "string": "[^,]+",
}


def make_calendar(
    spark: SparkSession,
    start_date: date = date(CALENDAR_YEARS[0], 1, 1),
    end_date: date = date(CALENDAR_YEARS[-1], 12, 31),
) -> DataFrame:
    """Generate one calendar row per day from ``start_date`` to ``end_date``, inclusive."""
    days_df = spark.range(max((end_date - start_date).days + 1, 0))
    start_col = F.lit(start_date.isoformat()).cast("date")
    return days_df.select(
        calendar_attributes(F.date_add(start_col, F.col("id").cast("int")))
    )


def make_calendar_for_years(years_df: DataFrame) -> DataFrame:
    """Generate one calendar row per day for each distinct ``year``."""
    days_df = years_df.select("year").distinct()
    days_df = days_df.selectExpr(
        "make_date(year, 1, 1) AS start", "dayofyear(make_date(year, 12, 31)) AS length"
    )
    days_df = days_df.selectExpr("start", "explode(sequence(0, length - 1)) AS step")
    return days_df.select(calendar_attributes(F.date_add("start", "step")))


def parse_calendar(lines_df: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse unquoted calendar CSV lines into typed columns, keeping the values as provided.

    Empty fields become null. Lines with the wrong field count or a value that cannot be cast are dropped.
    This also removes the header regardless of its position, so line order does not matter.
    """
    line_pattern = ",".join(
        f"(?:{_TYPE_PATTERNS[dtype]})?" for dtype in _COLUMN_TYPES.values()
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_COLUMN_TYPES | {"unreadable": "string"}).items()
    )
    parsed_col = F.from_csv(
        column, schema, {"quote": "", "columnNameOfCorruptRecord": "unreadable"}
    )
    parsed_df = lines_df.filter(F.col(column).rlike(rf"\A{line_pattern}\z")).select(
        parsed_col.alias("day")
    )
    return (
        add_pushdown_barrier(parsed_df, "day")
        .select("day.*")
        .filter("unreadable IS NULL")
        .drop("unreadable")
    )


def read_calendar_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a calendar CSV file, or a folder of them."""
    return parse_calendar(spark.read.text(location), "value")


def write_calendar_csv(calendar_df: DataFrame, location: str) -> None:
    """Write calendar rows as CSV with a header to a new folder at ``location``."""
    calendar_df.select(*_COLUMN_TYPES).write.csv(location, header=True)
