"""Row-level table operations: upsert, delete+insert, insert and bulk update.

Each is a single `Table.rewrite`, so it is atomic. On a partitioned table it first scans only the columns
needed to find the affected partitions, and rewrites only those. New rows for any other partition are
appended as new files.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import column_named
from blotter.operators.grouping import latest_per_key, deduplicate_by_key
from blotter.operators.joins import bloom_filter_by_keys
from blotter.operators.schema_changes import (
    SchemaPolicy,
    conform_to_schema,
    evolve_schema,
    get_missing_fields,
)
from blotter.operators.skew import salted_join
from blotter.scratch import materialize, materialize_with_metrics, scratch_scope
from blotter.warehouse import CommitMetadata, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Merge:
    """Row counts for an upsert. Each batch row is counted exactly once.

    ``set_aside`` counts rows skipped for a null in the key. Of the others, one per key is either ``inserted`` or
    ``matched`` to an existing row, and ``outranked`` counts the dropped duplicates.
    """

    set_aside: int = 0
    outranked: int = 0
    inserted: int = 0
    matched: int = 0

    @classmethod
    def last_of(cls, table: Table) -> "Merge":
        """Return the counts of the table's latest upsert, which were committed together with its data."""
        return cls(**table.marks.get("last_merge", {}))


def _has_null_key(key: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, key))


def replace_keys(
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    *,
    reconcile: Callable[[DataFrame], DataFrame] | None = None,
    on_schema_change: SchemaPolicy = SchemaPolicy.APPEND_NEW_COLUMNS,
    marks: CommitMetadata | None = None,
) -> None:
    """Delete the existing rows that match one of the distinct ``keys``, and insert ``rows``. Null keys never match.

    The table may contain duplicate keys. If given, ``reconcile`` receives the union of the deleted rows and
    ``rows``, and returns the rows to insert.
    """
    if not table.exists:
        table.replace(reconcile(rows) if reconcile else rows, marks)
        return

    def join_with_keys(existing: DataFrame, how: str) -> DataFrame:
        # Salt by the file row index, which spreads even identical rows and is deterministic across retries.
        indexed = existing.withColumn("_place", F.col("_metadata.row_index"))
        return salted_join(indexed, keys, keys.columns, F.col("_place"), how).drop(
            "_place"
        )

    with scratch_scope(table.spark):
        keys = materialize(keys, "keys")
        match_counts = table.count_by_partition(
            join_with_keys(bloom_filter_by_keys(table.read(), keys), "left_semi")
        )
        _replace_matching_rows(
            table,
            list(match_counts),
            join_with_keys,
            rows,
            reconcile,
            on_schema_change,
            marks,
        )


def _replace_matching_rows(
    table: Table,
    partitions: Sequence[int | None] | None,
    join_with_keys: Callable[[DataFrame, str], DataFrame],
    rows: DataFrame,
    reconcile: Callable[[DataFrame], DataFrame] | None,
    on_schema_change: SchemaPolicy,
    marks: CommitMetadata | None,
) -> None:
    """Rewrite the affected ``partitions``, replacing the matching rows with ``rows``."""
    schema = evolve_schema(table.schema, rows.schema, on_schema_change)
    if get_missing_fields(table.schema, schema):
        # Dropping a column requires a full rewrite, or its old values would reappear if it were added again.
        partitions = None
    existing = table.read(partitions)
    rows = conform_to_schema(rows, schema)
    if reconcile:
        rows = reconcile(
            conform_to_schema(
                join_with_keys(existing, "left_semi"), schema
            ).unionByName(rows)
        )
    table.rewrite(
        conform_to_schema(join_with_keys(existing, "left_anti"), schema).unionByName(
            rows
        ),
        partitions,
        marks,
    )


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    *,
    order: Sequence[str] = (),
    discard: Sequence[str] = (),
    keep_newer: bool = False,
    from_scratch: bool = False,
    on_schema_change: SchemaPolicy = SchemaPolicy.APPEND_NEW_COLUMNS,
    marks: CommitMetadata | None = None,
) -> Merge:
    """Merge ``batch`` into a table with one row per ``key``, fully replacing matched rows and inserting the rest.

    For duplicate keys in the batch, the row with the greatest ``order`` values is kept; without an order they are an
    error. ``discard`` lists columns to drop after deduplication. With ``keep_newer`` the existing row is compared too,
    so a late-arriving older version is ignored. ``from_scratch`` performs a full refresh. Rows with a null
    in the key could never be matched later, so they are skipped and counted.
    """
    if keep_newer and (not order or discard):
        raise ValueError("keep_newer needs order columns that are stored in the table")
    has_null_key = _has_null_key(key)
    deduplicated = deduplicate_by_key(batch.filter(~has_null_key), key, order)

    def build_metadata(
        offered: int, set_aside: int, keys: int, matched: int = 0
    ) -> CommitMetadata:
        stats = Merge(set_aside, offered - set_aside - keys, keys - matched, matched)
        return {**(marks or {}), "last_merge": asdict(stats)}

    def join_with_keys(existing: DataFrame, how: str) -> DataFrame:
        return existing.join(keys, list(key), how)

    if from_scratch or not table.exists:
        # Counting scans only the key columns, and the deduplicated rows are written directly to the table.
        input_rows, null_key_rows = batch.agg(
            F.count("*"), F.count_if(has_null_key)
        ).first()
        table.replace(
            deduplicated.drop(*discard),
            lambda written: build_metadata(input_rows, null_key_rows, written),
        )
    else:
        with scratch_scope(table.spark):
            deduplicated, counts = _materialize_deduplicated(batch, key, order)
            keys = deduplicated.select(*key)
            match_counts = table.count_by_partition(
                join_with_keys(bloom_filter_by_keys(table.read(), keys), "left_semi")
            )
            reconcile = (
                (lambda versions: latest_per_key(versions, key, order))
                if keep_newer
                else None
            )
            metadata = build_metadata(**counts, matched=sum(match_counts.values()))
            _replace_matching_rows(
                table,
                list(match_counts),
                join_with_keys,
                deduplicated.drop(*discard),
                reconcile,
                on_schema_change,
                metadata,
            )

    stats = Merge.last_of(table)
    level = logging.WARNING if stats.set_aside else logging.INFO
    log.log(
        level,
        "%s: set aside %d rows with a null %s",
        table.name,
        stats.set_aside,
        " or ".join(key),
    )
    return stats


def _materialize_deduplicated(
    batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the latest row for each key, collecting the batch's row counts in the same pass."""
    has_null_key = _has_null_key(key)
    deduplicated = (
        latest_per_key(batch, key, order, count_as="_rows")
        if order
        else batch.withColumn("_rows", F.lit(1))
    )
    deduplicated, counts = materialize_with_metrics(
        deduplicated,
        "winners",
        offered=F.zeroifnull(F.sum("_rows")),
        set_aside=F.zeroifnull(F.sum(F.when(has_null_key, F.col("_rows")))),
        keys=F.count_if(~has_null_key),
    )
    return deduplicated.filter(~has_null_key).drop("_rows"), counts


def delete_insert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    *,
    on_schema_change: SchemaPolicy = SchemaPolicy.APPEND_NEW_COLUMNS,
    marks: CommitMetadata | None = None,
) -> None:
    """Delete every existing row whose ``key`` occurs in ``batch``, and insert all of ``batch``.

    Both sides may contain duplicate keys. A key containing a null never matches.
    """
    keys = batch.select(*key).filter(~_has_null_key(key)).distinct()
    replace_keys(table, keys, batch, on_schema_change=on_schema_change, marks=marks)


def insert(
    table: Table,
    batch: DataFrame,
    *,
    on_schema_change: SchemaPolicy = SchemaPolicy.APPEND_NEW_COLUMNS,
    marks: CommitMetadata | None = None,
) -> None:
    """Append all of ``batch`` without matching keys. Existing rows are rewritten only to drop a column."""
    existing = table.read() if table.exists else batch
    schema = evolve_schema(existing.schema, batch.schema, on_schema_change)
    if get_missing_fields(existing.schema, schema):
        table.rewrite(
            conform_to_schema(existing, schema).union(conform_to_schema(batch, schema)),
            None,
            marks,
        )
    else:
        table.rewrite(conform_to_schema(batch, schema), (), marks)


def update_where(
    table: Table, condition: Column, assignments: dict[str, Column]
) -> None:
    """Apply ``assignments`` to the rows that match ``condition``. Both are evaluated against the original row."""
    existing = table.read()
    updates = {
        name: F.when(condition, value.cast(existing.schema[name].dataType)).otherwise(
            column_named(name)
        )
        for name, value in assignments.items()
    }
    partitions = (
        list(table.count_by_partition(existing.filter(condition)))
        if table.is_partitioned
        else None
    )
    table.rewrite(table.read(partitions).withColumns(updates), partitions)


def compact(table: Table, max_folders: int = 1) -> None:
    """Compact partitions that inserts have spread over more than ``max_folders`` folders, keeping rows and metadata."""
    fragmented = [
        partition
        for partition, count in Counter(table.folders.values()).items()
        if count > max_folders
    ]
    if fragmented:
        table.rewrite(table.read(fragmented), fragmented)
