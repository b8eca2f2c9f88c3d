"""SCD Type 2 history: each row version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

The open version of a key has a null ``valid_to``. A key deleted from the source stays open.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from blotter.functions.keys import surrogate_key
from blotter.functions.literals import timestamp_ntz_literal
from blotter.operators.grouping import DuplicateKeyError, latest_per_key
from blotter.operators.ordering import add_running_aggregates
from blotter.warehouse import CommitMetadata, Partitioning, Table

log = logging.getLogger(__name__)

# Open and closed versions are partitioned separately. A run rewrites the open ones and only appends to the closed ones.
OPEN_CLOSED_PARTITIONING = Partitioning(
    "is_closed", "int(valid_to IS NOT NULL)", gather=False
)
_OPEN_PARTITION = 0


def snapshot_by_check(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    observed_at: datetime,
    order: Sequence[str] = (),
) -> bool:
    """Open a version at ``observed_at`` for every key that is new or has changed in any of ``tracked_cols``.

    For duplicate keys, the row with the greatest ``order`` values is used. Without an order, conflicting duplicates
    raise `DuplicateKeyError` and nothing is committed. Rows with a null in the key are dropped. Returns False without
    writing if the history is already up to date as of ``observed_at``. ``source`` is scanned once.
    """
    timestamp = observed_at.isoformat(timespec="microseconds")
    if table.marks.get("observed_at", "") >= timestamp:
        log.info("%s already reflects %s", table.name, observed_at)
        return False
    selected = source.select(*dict.fromkeys([*key, *tracked_cols, *order])).dropna(
        subset=list(key)
    )
    values = F.struct(*dict.fromkeys([*order, *tracked_cols]))
    has_conflict = F.lit(False) if order else F.min(values) != F.max(values)
    current = selected.groupBy(*key).agg(
        F.max(values).alias("_row"), has_conflict.alias("_disputed")
    )
    current = current.select(
        *key, *(f"_row.{name}" for name in tracked_cols), "_disputed"
    )

    def has_changed(old: Column, new: Column) -> Column:
        return ~F.struct(*(old[c] for c in tracked_cols)).eqNullSafe(
            F.struct(*(new[c] for c in tracked_cols))
        )

    _merge_versions(
        table,
        _with_scd_columns(current, key, timestamp_ntz_literal(observed_at)),
        key,
        has_changed,
        {"observed_at": timestamp},
    )
    return True


def snapshot_by_timestamp(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    updated_at_col: str,
    order: Sequence[str] = (),
    marks: CommitMetadata | None = None,
) -> None:
    """Open a version for every key that is new or has a later ``updated_at_col``, even if its values are unchanged.

    For duplicate keys, the latest row by ``updated_at_col`` and then ``order`` is used. Rows with a null
    in the key or a null update time are dropped. The operation is idempotent.
    """
    selected = source.select(
        *dict.fromkeys([*key, *tracked_cols, *order]),
        F.col(updated_at_col).alias("_since"),
    )
    current = latest_per_key(
        selected.dropna(subset=[*key, "_since"]), key, ["_since", *order]
    )
    versions = _with_scd_columns(
        current.select(*key, *tracked_cols, "_since"), key, F.col("_since")
    ).drop("_since")
    versions = versions.withColumn("_disputed", F.lit(False))
    _merge_versions(
        table,
        versions,
        key,
        lambda old, new: new["valid_from"] > old["valid_from"],
        marks,
    )


def create_if_absent(
    table: Table, source: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> None:
    """Create an empty history table for readers if none exists, taking the column types from ``source``."""
    if not table.exists:
        table.replace(
            _with_scd_columns(
                source.select(*key, *tracked_cols).limit(0),
                key,
                timestamp_ntz_literal(None),
            )
        )


def _with_scd_columns(
    df: DataFrame, key: Sequence[str], start: Column, end: Column | None = None
) -> DataFrame:
    return df.select(
        "*",
        surrogate_key([*key, start]).alias("scd_id"),
        start.alias("updated_at"),
        start.alias("valid_from"),
        (timestamp_ntz_literal(None) if end is None else end).alias("valid_to"),
    )


def _merge_versions(
    table: Table,
    candidates: DataFrame,
    key: Sequence[str],
    supersedes: Callable[[Column, Column], Column],
    marks: CommitMetadata | None,
) -> None:
    """Merge each key's candidate with its open version. Both sides have one row per key, so the join has no skew.

    Conflicting duplicates, flagged as ``_disputed``, are detected during the write and abort the commit.
    """
    if table.spec.partitioning != OPEN_CLOSED_PARTITIONING:
        raise ValueError(
            f"{table.name} must be laid out with OPEN_APART to hold a history"
        )
    conflicts = Observation()

    def observe_conflicts(df: DataFrame) -> DataFrame:
        return df.observe(
            conflicts,
            F.min(F.when(F.col("_disputed"), F.to_json(F.struct(*key)))).alias("key"),
        )

    def validate_commit(rows_written: int) -> CommitMetadata:
        if rows_written and (example := conflicts.get["key"]):
            raise DuplicateKeyError(
                f"a key is repeated with different values, for example {example}"
            )
        return marks or {}

    if not table.exists:
        table.replace(observe_conflicts(candidates).drop("_disputed"), validate_commit)
        return
    version = F.struct(*candidates.drop(*key, "_disputed").columns)
    existing = table.read([_OPEN_PARTITION]).select(*key, version.alias("_old"))
    joined = existing.join(
        candidates.select(*key, version.alias("_new"), "_disputed"), list(key), "full"
    )
    old, new = F.col("_old"), F.col("_new")
    next_version = F.when(old.isNull() | supersedes(old, new), new)
    versions = F.array_compact(
        F.array(old.withField("valid_to", next_version["valid_from"]), next_version)
    )
    table.rewrite(
        observe_conflicts(joined).select(*key, F.inline(versions)),
        [_OPEN_PARTITION],
        validate_commit,
    )


def backfill_by_check(
    snapshots: DataFrame, key: Sequence[str], tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Compute in one pass the history that repeated runs of `snapshot_by_check` would produce.

    ``snapshots`` has one row per key and run, so a key's window size is bounded by the number of runs.
    """
    window = Window.partitionBy(*key).orderBy(time_col)
    values = F.struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_changed", ~values.eqNullSafe(F.lag(values).over(window))
    ).filter("_changed")
    changes = changes.select(*key, *tracked_cols, time_col)
    return _with_scd_columns(
        changes, key, F.col(time_col), F.lead(time_col).over(window)
    ).drop(time_col)


def close_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set each version's ``valid_to`` to the next ``valid_from`` of its key. Scales to keys with many versions."""
    aggregates = {"valid_to": ("min", "valid_from")}
    return add_running_aggregates(
        versions.drop("valid_to"), key, "valid_from", aggregates, newest_first=True
    )


def _is_valid_at(timestamp: Column) -> Column:
    return (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    )


def get_versions_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``. On a boundary, the newer version is returned."""
    return history.filter(_is_valid_at(timestamp_ntz_literal(timestamp)))


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of every key."""
    return history.filter(F.col("valid_to").isNull())


def join_as_of(
    events: DataFrame, history: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the version of its ``key`` valid at ``time_col``, with nulls if there is none.

    This runs as a hash or sort-merge join on the key, with the validity interval as a residual condition.
    """
    aliases = {name: f"_version_{i}" for i, name in enumerate(key)}
    condition = [
        *(F.col(name) == F.col(alias) for name, alias in aliases.items()),
        _is_valid_at(F.col(time_col)),
    ]
    return events.join(history.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
