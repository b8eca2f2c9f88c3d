"""Apply numbered batches of new and corrected incidents to a large fact table.

The table's commit metadata tracks applied batches, so each is applied exactly once, even if a job is rerun.
This requires a batch to be complete before any of its rows become visible to a job.

Corrections can affect any year, which makes every pass over the fact table expensive. Pending batches are
therefore combined into a single pass that produces the same rows as applying them in order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.merge import Merge, insert, replace_keys, upsert
from blotter.operators.schema_changes import SchemaPolicy
from blotter.operators.skew import salted_join
from blotter.plans.fact_loads import FACT_KEY
from blotter.plans.layout import FACT
from blotter.plans.models import build_fact_rows, stage, stage_changes
from blotter.scratch import materialize, scratch_scope
from blotter.warehouse import CommitMetadata, Table, Warehouse

_VERSION_ORDER = ("batch_no", "updated_at", "change_id")


def get_pending_batches(table: Table, changes: DataFrame) -> list[int]:
    """Return the batch numbers in ``changes`` not yet applied to ``table``, in ascending order."""
    available_batches = {
        row.batch_no for row in changes.select("batch_no").distinct().collect()
    }
    return sorted(available_batches.difference(table.marks.get("batches", ())))


def select_batches(
    table: Table, changes: DataFrame, batches: Sequence[int]
) -> tuple[DataFrame, CommitMetadata]:
    """Return the staged rows of ``batches`` and the commit metadata that records them as applied to ``table``."""
    staged = stage_changes(changes.filter(F.col("batch_no").isin(list(batches))))
    return staged, {"batches": [*table.marks.get("batches", ()), *batches]}


def _select_pending_changes(
    table: Table, changes: DataFrame
) -> tuple[DataFrame | None, CommitMetadata]:
    """Return the pending staged rows (None if there is nothing to apply) and their commit metadata.

    The first load always returns a DataFrame, so that the table picks up the batches' columns.
    """
    batches = get_pending_batches(table, changes)
    if not batches and "batches" in table.marks:
        return None, {}
    return select_batches(table, changes, batches)


def merge_deliveries(
    warehouse: Warehouse,
    changes: DataFrame,
    key: Sequence[str] = FACT_KEY,
    carry: Sequence[str] = (),
    on_schema_change: SchemaPolicy = SchemaPolicy.APPEND_NEW_COLUMNS,
) -> Merge | None:
    """Upsert the pending batches, keeping the latest version from the latest batch for each ``key``.

    ``carry`` lists extra columns for the fact table, such as ``case_status`` or ``last_batch_no``. Returns the merge
    result, or None if nothing was pending.
    """
    fact = warehouse.table(FACT)
    staged, commit_metadata = _select_pending_changes(fact, changes)
    if staged is None:
        return None
    drop_cols = [name for name in _VERSION_ORDER if name not in carry]
    batch = build_fact_rows(
        staged.withColumn("last_batch_no", F.col("batch_no")), [*carry, *drop_cols]
    )
    return upsert(
        fact,
        batch,
        key,
        order=_VERSION_ORDER,
        discard=drop_cols,
        on_schema_change=on_schema_change,
        marks=commit_metadata,
    )


def start_unkeyed_fact(warehouse: Warehouse, raw: DataFrame) -> None:
    """Initialize the fact table from all raw rows, including duplicates and null ids, with ``batch_no`` for later loads."""
    warehouse.table(FACT).replace(
        build_fact_rows(stage(raw, ["int(NULL) AS batch_no"]), ["batch_no"])
    )


def delete_insert_deliveries(warehouse: Warehouse, changes: DataFrame) -> None:
    """Replace all existing rows of each incoming incident with all its rows from the latest batch that contains it."""
    fact = warehouse.table(FACT)
    staged, commit_metadata = _select_pending_changes(fact, changes)
    if staged is None:
        return
    with scratch_scope(warehouse.spark):
        rows = materialize(build_fact_rows(staged, ["batch_no"]), "delivered")
        rows = rows.withColumn("place", F.col("_metadata.row_index"))
        latest_batches = rows.groupBy("incident_id").agg(
            F.max("batch_no").alias("last_batch_no")
        )
        rows = salted_join(
            rows, latest_batches, FACT_KEY, spread_by=F.col("place"), how="left"
        )
        rows_to_insert = rows.filter(
            "incident_id IS NULL OR batch_no = last_batch_no"
        ).drop("place", "last_batch_no")
        replace_keys(
            fact,
            latest_batches.select(*FACT_KEY),
            rows_to_insert,
            marks=commit_metadata,
        )


def append_deliveries(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append all rows of the pending batches without reading or rewriting existing rows."""
    fact = warehouse.table(FACT)
    staged, commit_metadata = _select_pending_changes(fact, changes)
    if staged is not None:
        insert(fact, build_fact_rows(staged, ["batch_no"]), marks=commit_metadata)
