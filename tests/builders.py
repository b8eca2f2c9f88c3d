"""Test data builders and fault injection helpers. All incidents are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources import files
from blotter.sources.inputs import SCHEMAS
from blotter.warehouse import TableSpec

parse_timestamp = datetime.fromisoformat

_page_ids = count(1)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: str, *rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return SparkSession.active().createDataFrame(
        _to_arrow_table(rows, spark_schema), spark_schema
    )


def write_parquet_file(path: Path, schema: str, *rows) -> str:
    """Write a single Parquet file and return its path. See `make_df` for ``schema`` and ``rows``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, StructType.fromDDL(SCHEMAS.get(schema, schema))), path
    )
    return str(path)


def write_input_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, *tables.get(name, ()))
    return str(data_dir)


def make_incident(
    row_id: int,
    incident_no: str | None,
    offense_time: str | None = "2023-03-01T12:00:00",
    **fields,
) -> dict:
    """Build a valid raw incident row, with optional field overrides."""
    return {
        "row_id": row_id,
        "incident_number": incident_no,
        "offense_date": offense_time,
        "offense_description": "Shoplifting",
        "offense_category": "THEFT",
        "latitude": "41.7",
        "longitude": "-101.5",
        "street_address": "1 Elm St",
        "ward": "5",
        "precinct": "P2",
        "council_district": "3",
        "published_at": parse_timestamp("2023-03-02"),
        **fields,
    }


def make_change(
    change_id: int, batch_no: int, incident_no: str | None, updated_at: str, **fields
) -> dict:
    """Build a change record for one version of an incident."""
    delivery_fields = {
        "change_id": change_id,
        "batch_no": batch_no,
        "landed_at": datetime(2026, batch_no + 1, 1),
    }
    return make_incident(
        0,
        incident_no,
        updated_at=parse_timestamp(updated_at),
        **delivery_fields,
        **fields,
    )


def make_page(
    dataset_id: str,
    pull_no: int,
    offset: int,
    body,
    limit: int = 2,
    status: int | None = 200,
) -> dict:
    """Build the recorded HTTP response for one feed page. A list ``body`` is serialized as JSON."""
    return {
        "page_id": next(_page_ids),
        "dataset_id": dataset_id,
        "pull_no": pull_no,
        "page_offset": offset,
        "page_limit": limit,
        "http_status": status,
        "fetched_at": parse_timestamp("2026-06-25"),
        "body": (
            json.dumps(body, indent=1, ensure_ascii=False)
            if isinstance(body, list)
            else body
        ),
    }


def make_feed_record(incident_no: str, **fields) -> dict:
    """Build a feed record, with optional field overrides."""
    return {
        ":id": f"row-{incident_no}",
        "incident_number": incident_no,
        "offense_date": "2023-01-05",
        **fields,
    }


def make_pull_pages(
    dataset_id: str, pull_no: int, records: list[dict], limit: int = 2
) -> list[dict]:
    """Paginate ``records`` into a complete, valid pull."""
    offsets = range(0, len(records) + 1, limit)
    return [
        make_page(dataset_id, pull_no, offset, records[offset : offset + limit], limit)
        for offset in offsets
    ]


@contextmanager
def stopped_before_publishing(spec: TableSpec, after: int = 0):
    """Inject and expect a failure between a table's data write and its commit. The first ``after`` commits succeed."""
    original_create_text = files.create_text
    commit_counter = count()

    def create_text_or_fail(spark, path, text):
        if f"/{spec.name.replace('.', '/')}/" in path and next(commit_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def settings(**values):
    """Temporarily override ``spark.sql`` settings. Underscores in the names are converted to dots."""
    conf = SparkSession.active().conf
    values = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.unset(name) if value is None else conf.set(name, value)
