"""Transfer raw incidents between warehouses, cast their fields on load, and update them in place."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.cleaning import (
    clean_text_sql,
    integer_sql,
    number_sql,
    timestamp_sql,
    trimmed_sql,
)
from blotter.functions.literals import sql_string
from blotter.operators.conversion import convert_or_reject
from blotter.operators.merge import update_where
from blotter.plans.layout import RAW, RAW_TYPED, REJECTED_ROWS
from blotter.session import run_concurrently
from blotter.sources.parquet_stage import ParquetStage, export_rows, validate_row_counts
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5

# Raw fields to cast for the typed table. Order matters: a rejected row reports the first field that fails.
TYPED_FIELDS = {
    "offense_date": timestamp_sql,
    "latitude": number_sql,
    "longitude": number_sql,
    "ward": integer_sql,
}


@dataclass(frozen=True)
class TransferResult:
    """Row counts and preview rows from a completed transfer."""

    loaded: int
    skipped: int
    preview: list[Row]


def transfer_raw(raw: DataFrame, stage_dir: str, target: Warehouse) -> TransferResult:
    """Export ``raw`` to ``stage_dir``, then replace the raw table of ``target`` if the row counts reconcile."""
    table = target.table(RAW)
    export_path, source_count = run_concurrently(
        target.spark, lambda: export_rows(raw, stage_dir), raw.count
    )
    copy_result = ParquetStage(target.spark, [export_path]).copy_into(
        table, replace=True, expected_rows=source_count
    )
    preview = table.read().take(_PREVIEW_ROWS)
    for row in preview:
        log.info("%s: %.300s", table.name, row)
    return TransferResult(copy_result.loaded, copy_result.skipped, preview)


def load_typed(warehouse: Warehouse, raw: DataFrame) -> tuple[int, int]:
    """Write successfully cast rows to the typed table and the rest to the reject table. Return both counts."""
    typed_rows, rejected_rows = convert_or_reject(
        raw, TYPED_FIELDS, prepare=trimmed_sql
    )
    loaded_count, rejected_count, source_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RAW_TYPED).replace(typed_rows),
        lambda: warehouse.table(REJECTED_ROWS).replace(rejected_rows),
        raw.count,
    )
    validate_row_counts(source_count, loaded_count, rejected_count)
    log.info("loaded %d typed rows, rejected %d", loaded_count, rejected_count)
    return loaded_count, rejected_count


def reclassify(warehouse: Warehouse, description: str, category: str) -> None:
    """Set ``category`` on every raw row matching ``description``, ignoring case and surrounding whitespace."""
    matches_description = F.expr(
        f"{clean_text_sql('offense_description')} = {clean_text_sql(sql_string(description))}"
    )
    update_where(
        warehouse.table(RAW), matches_description, {"offense_category": F.lit(category)}
    )
