"""Convert Python values and names to Spark expressions."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(sql_name(name))


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal. A plain literal would shift with the session time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records`` and a DDL ``schema``. Missing fields are null; extras are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
