"""Queries that ingest the paginated feed and Parquet files into a raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.cleaning import timestamp_sql
from blotter.functions.literals import column_named
from blotter.operators.schema_changes import conform_to_schema
from blotter.plans.feed_report import build_feed_report
from blotter.plans.ingest import load_feed
from blotter.plans.layout import RAW, RAW_TYPED, REJECTED_ROWS
from blotter.plans.transfer import TYPED_FIELDS, load_typed, reclassify, transfer_raw
from blotter.queries.common import (
    REPORT_ROW_LIMIT,
    REPORT_YEARS,
    read_pages,
    read_raw,
    create_warehouse_from_raw,
)
from blotter.scratch import new_scratch_location
from blotter.sources.inputs import (
    INCIDENT_FIELDS,
    RECORD_ID_FIELD,
    SCHEMAS,
    get_input_location,
)
from blotter.sources.json_lines import read_json_lines, write_json_lines
from blotter.sources.landing import nested_field
from blotter.sources.pages import field_inventory, judge_pulls, pull_outcomes
from blotter.sources.parquet_stage import ParquetStage
from blotter.warehouse import Warehouse


def ingest_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset from its latest complete, non-empty pull and return the raw table."""
    warehouse = Warehouse.temporary(spark)
    load_feed(warehouse, read_pages(spark, data_dir))
    return warehouse.read(RAW).select(
        "dataset_id", column_named(RECORD_ID_FIELD).alias("source_id"), *INCIDENT_FIELDS
    )


def feed_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded record's geocode and flags, typed to match the Parquet extract schema."""
    warehouse = Warehouse.temporary(spark)
    load_feed(warehouse, read_pages(spark, data_dir))
    raw = warehouse.read(RAW)
    extract_schema = StructType.fromDDL(SCHEMAS["raw_incidents"])
    nested_cols = (
        nested_field(raw, name, extract_schema[name].dataType)
        for name in ("geocode", "flags")
    )
    return raw.select(
        "dataset_id", column_named(RECORD_ID_FIELD).alias("source_id"), *nested_cols
    )


def ingest_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each pull and the resulting raw row count of its dataset."""
    return pull_outcomes(judge_pulls(read_pages(spark, data_dir)))


def feed_filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three fields of incidents from 2022 onward, applying the filter and projection before writing."""
    fields = ["incident_number", "offense_date", "offense_category"]
    year_filter = F.year(F.expr(timestamp_sql("record['offense_date']"))) >= 2022
    warehouse = Warehouse.temporary(spark)
    load_feed(warehouse, read_pages(spark, data_dir), where=year_filter, fields=fields)
    return warehouse.read(RAW).select("dataset_id", *fields)


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset's fields, reporting how often they are populated and their JSON types."""
    return field_inventory(read_pages(spark, data_dir))


def feed_to_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's yearly report end to end, through the raw table and star schema."""
    return build_feed_report(
        Warehouse.temporary(spark),
        read_pages(spark, data_dir),
        REPORT_YEARS,
        REPORT_ROW_LIMIT,
    )


def raw_from_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main feed as JSON Lines, reload it with schema inference and return the raw table."""
    export_dir = new_scratch_location(spark, "dump")
    warehouse = Warehouse.temporary(spark)
    raw = read_raw(spark, data_dir)
    write_json_lines(raw, export_dir)
    warehouse.table(RAW).replace(read_json_lines(spark, export_dir, INCIDENT_FIELDS))
    return conform_to_schema(warehouse.read(RAW), raw.schema)


def raw_export_and_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a second warehouse's raw table from a Parquet export of the main feed, and return it."""
    target = Warehouse.temporary(spark)
    transfer_raw(
        read_raw(spark, data_dir), new_scratch_location(spark, "stage"), target
    )
    return target.read(RAW)


def load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed and its change batches into one table, matching their differing schemas by column name."""
    stage = ParquetStage(
        spark,
        [
            get_input_location(data_dir, name)
            for name in ("raw_incidents", "incident_changes")
        ],
    )
    table = Warehouse.temporary(spark).table(RAW)
    stage.create_table(table)
    stage.copy_into(table)
    return table.read().select(
        "row_id",
        "change_id",
        *INCIDENT_FIELDS,
        "case_status",
        "published_at",
        "updated_at"
    )


def load_skip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's load status, with its typed values or the column that caused its rejection."""
    warehouse = Warehouse.temporary(spark)
    load_typed(warehouse, read_raw(spark, data_dir))
    id_cols = ["row_id", "incident_number"]
    rejected = warehouse.read(REJECTED_ROWS).select(
        *id_cols, F.lit("rejected").alias("status"), "bad_column"
    )
    loaded = warehouse.read(RAW_TYPED).select(
        *id_cols, F.lit("loaded").alias("status"), *TYPED_FIELDS
    )
    return rejected.unionByName(loaded, allowMissingColumns=True)


def reclassify_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-update motor vehicle theft rows to a test category and return the raw table."""
    warehouse = create_warehouse_from_raw(spark, data_dir)
    reclassify(warehouse, "theft of motor vehicle", "reclassified_test")
    return warehouse.read(RAW).select("row_id", *INCIDENT_FIELDS)
