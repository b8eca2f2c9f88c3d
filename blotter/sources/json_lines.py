"""Read and write UTF-8 JSON Lines files, with one object per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from blotter.operators.schema_changes import get_missing_fields


def write_json_lines(df: DataFrame, location: str) -> None:
    """Write each row as a JSON object to a new folder at ``location``.

    Nulls are written explicitly so readers can infer a struct even when its fields are null in every row.
    """
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        location, ignoreNullFields=False
    )


def read_json_lines(
    spark: SparkSession, location: str, string_fields: Sequence[str] = ()
) -> DataFrame:
    """Read JSON Lines, inferring the schema from all records and failing on malformed lines.

    ``string_fields`` come first and are read as strings, even if absent from every record or sent as numbers.
    """
    inferred_schema = spark.read.json(location, mode="FAILFAST").schema
    string_schema = StructType(
        [StructField(name, StringType()) for name in string_fields]
    )
    return spark.read.json(
        location,
        StructType(
            string_schema.fields + get_missing_fields(inferred_schema, string_schema)
        ),
        mode="FAILFAST",
    )
