"""Warehouse input tables, each stored as ``<folder>/<name>.parquet``.

Explicit schemas avoid a schema inference job over file footers on every read, and streaming reads require them.
"""

from pyspark.sql import DataFrame, SparkSession

# Raw incident fields. The feed sends all of them as strings.
INCIDENT_FIELDS = (
    "incident_number",
    "offense_date",
    "offense_description",
    "offense_category",
    "latitude",
    "longitude",
    "street_address",
    "ward",
    "precinct",
    "council_district",
)

# Metadata fields that the portal adds to every record.
RECORD_ID_FIELD = ":id"
CREATED_AT_FIELD = ":created_at"

_INCIDENT_DDL = ", ".join(f"{field} string" for field in INCIDENT_FIELDS)

SCHEMAS = {
    # One full download. Rows with the same row_id are duplicates caused by overlapping pages.
    "raw_incidents": (
        f"row_id bigint, {_INCIDENT_DDL}, published_at timestamp_ntz, geocode struct<method: string, score: bigint>, "
        "flags array<string>, notes string"
    ),
    # Numbered batches of new and corrected incidents. Each row is a complete version of the record.
    "incident_changes": (
        "change_id bigint, batch_no int, landed_at timestamp_ntz, updated_at timestamp_ntz, case_status string, "
        f"{_INCIDENT_DDL}"
    ),
    # Successive full downloads and the run log with their extraction times.
    "incident_extracts": f"row_id bigint, run_id bigint, {_INCIDENT_DDL}",
    "extract_runs": "run_id bigint, run_at timestamp_ntz, full_refresh boolean",
    # Portal API responses, one row per request.
    "feed_pages": (
        "page_id bigint, dataset_id string, pull_no int, page_offset bigint, page_limit int, http_status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    # The calendar CSV file, one row per line.
    "calendar_lines": "line_id bigint, line_text string",
}


def get_input_location(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_location(folder, name))
