"""Build and query the warehouse's SCD Type 2 history tables."""

import logging
from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.keys import row_digest
from blotter.operators import history
from blotter.operators.compare import diff_snapshots
from blotter.operators.grouping import DuplicateKeyError, most_frequent
from blotter.operators.joins import null_safe_join
from blotter.plans.deliveries import get_pending_batches, select_batches
from blotter.plans.fact_loads import FACT_KEY
from blotter.plans.layout import DELIVERED_HISTORY, INCIDENT_HISTORY, OFFENSE_HISTORY
from blotter.plans.models import (
    STAGING_SQL,
    filter_by_years,
    stage,
    stage_changes,
    with_row_id,
)
from blotter.plans.runs import Run, list_downloads, list_runs
from blotter.scratch import materialize
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

DOWNLOAD_TRACKED_COLUMNS = (
    "offense_datetime",
    "offense_category",
    "offense_description",
    "street_address",
    "precinct",
)
DELIVERY_TRACKED_COLUMNS = (
    "offense_datetime",
    "offense_category",
    "street_address",
    "case_status",
)

_DESCRIPTION = "offense_description"
_CATEGORY = "offense_category"


def snapshot_offenses(warehouse: Warehouse, raw: DataFrame, run_at: datetime) -> bool:
    """Snapshot the description-to-category mapping as of ``run_at``.

    An extract that maps a description to multiple categories is ambiguous. In that case, reject the whole extract,
    leave the history unchanged and return False.
    """
    # Deduplicate first so that only the distinct raw pairs are cleaned.
    mappings = stage(raw.dropDuplicates([_DESCRIPTION, _CATEGORY]))
    try:
        history.snapshot_by_check(
            warehouse.table(OFFENSE_HISTORY),
            mappings,
            [_DESCRIPTION],
            [_CATEGORY],
            run_at,
        )
    except DuplicateKeyError as error:
        log.warning("refusing the offense snapshot of %s: %s", run_at, error)
        return False
    return True


def replay_offense_snapshots(
    warehouse: Warehouse, extracts: DataFrame, run_log: DataFrame
) -> list[Run]:
    """Snapshot every logged extract in chronological order and return the rejected runs."""
    run_extracts = list_downloads(extracts, run_log)
    rejected_runs = [
        run
        for run, extract in run_extracts
        if not snapshot_offenses(warehouse, extract, run.run_at)
    ]
    history.create_if_absent(
        warehouse.table(OFFENSE_HISTORY), stage(extracts), [_DESCRIPTION], [_CATEGORY]
    )
    return rejected_runs


def backfill_offense_history(extracts: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compute the history that `replay_offense_snapshots` stores, in a single scan of all extracts."""
    mappings = (
        stage(extracts, ["run_id"])
        .select("run_id", _DESCRIPTION, _CATEGORY)
        .dropna(subset=_DESCRIPTION)
        .distinct()
    )
    mappings = materialize(mappings, "offense-pairs")
    rejected_runs = (
        mappings.groupBy("run_id", _DESCRIPTION)
        .count()
        .filter(F.col("count") > 1)
        .select("run_id")
        .distinct()
    )
    accepted_runs = run_log.join(rejected_runs, "run_id", "left_anti")
    return history.backfill_by_check(
        mappings.join(accepted_runs, "run_id"), [_DESCRIPTION], [_CATEGORY], "run_at"
    )


def snapshot_incidents(
    warehouse: Warehouse,
    raw: DataFrame,
    run_at: datetime,
    key_cols: Sequence[str] = FACT_KEY,
    tracked_cols: Sequence[str] = DOWNLOAD_TRACKED_COLUMNS,
) -> None:
    """Snapshot the ``tracked_cols`` of each incident's latest record as of ``run_at``."""
    staged = stage(with_row_id(raw), ["row_id"])
    history.snapshot_by_check(
        warehouse.table(INCIDENT_HISTORY),
        staged,
        key_cols,
        tracked_cols,
        run_at,
        order=["row_id"],
    )


def replay_incident_snapshots(
    warehouse: Warehouse,
    extracts: DataFrame,
    run_log: DataFrame,
    key_cols: Sequence[str] = FACT_KEY,
    tracked_cols: Sequence[str] = DOWNLOAD_TRACKED_COLUMNS,
) -> None:
    """Version every incident by comparing ``tracked_cols`` across consecutive extracts."""
    for run, extract in list_downloads(extracts, run_log):
        snapshot_incidents(warehouse, extract, run.run_at, key_cols, tracked_cols)
    history.create_if_absent(
        warehouse.table(INCIDENT_HISTORY),
        stage(extracts, ["row_id"]),
        key_cols,
        tracked_cols,
    )


def snapshot_deliveries(
    warehouse: Warehouse,
    changes: DataFrame,
    tracked_cols: Sequence[str] = DELIVERY_TRACKED_COLUMNS,
) -> None:
    """Version every incident by its update timestamp, applying pending change batches in order."""
    table = warehouse.table(DELIVERED_HISTORY)
    for batch_no in get_pending_batches(table, changes):
        staged, commit_metadata = select_batches(table, changes, [batch_no])
        history.snapshot_by_timestamp(
            table,
            staged,
            FACT_KEY,
            tracked_cols,
            "updated_at",
            order=["change_id"],
            marks=commit_metadata,
        )
    history.create_if_absent(table, stage_changes(changes), FACT_KEY, tracked_cols)


def capture_changes(extracts: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts.

    Records are compared after staging, so differences removed by cleaning are ignored. Empty runs are skipped.
    Only a hash of each record is shuffled.
    """
    run_ids = [run.run_id for run in list_runs(run_log, having_rows_in=extracts)]
    run_id_array = F.lit(run_ids).cast("array<bigint>")
    snapshots = stage(
        extracts.filter(F.col("run_id").isin(run_ids)), ["row_id", "run_id"]
    ).select(
        (F.array_position(run_id_array, F.col("run_id")) - 1)
        .cast("int")
        .alias("state"),
        "row_id",
        "incident_id",
        row_digest(list(STAGING_SQL)).alias("digest"),
    )
    changes = diff_snapshots(snapshots, ["row_id"], "state", len(run_ids))
    return changes.select(
        F.get(run_id_array, "state").alias("run_id"),
        "row_id",
        "change_type",
        "incident_id",
    )


def get_current_classification(offense_history: DataFrame) -> DataFrame:
    """Return the current version and the number of ``versions`` for every description in the history."""
    return offense_history.groupBy(_DESCRIPTION).agg(
        F.max_by(_CATEGORY, "valid_from").alias(_CATEGORY),
        F.max("valid_from").alias("valid_from"),
        F.count("*").alias("versions"),
    )


def get_reclassification_timeline(
    offense_history: DataFrame, description: str | None = None
) -> DataFrame:
    """Return the numbered versions of one ``description``, or of all reclassified descriptions, oldest first."""
    version_window = Window.partitionBy(_DESCRIPTION).orderBy("valid_from")
    timeline = offense_history.select(
        _DESCRIPTION,
        F.row_number().over(version_window).alias("version_no"),
        F.lag(_CATEGORY).over(version_window).alias("previous_category"),
        _CATEGORY,
        "valid_from",
        "valid_to",
    )
    is_reclassified = (F.col("version_no") > 1) | F.col("valid_to").isNotNull()
    predicate = (
        is_reclassified if description is None else F.col(_DESCRIPTION) == description
    )
    return timeline.filter(predicate).orderBy(_DESCRIPTION, "version_no")


def add_categories_as_of(staged: DataFrame, offense_history: DataFrame) -> DataFrame:
    """Add the category valid at each incident's offense time, and its ``valid_from``, with a point-in-time join."""
    versions = offense_history.select(
        _DESCRIPTION, F.col(_CATEGORY).alias("category_as_of"), "valid_from", "valid_to"
    )
    return history.join_as_of(
        staged, versions, [_DESCRIPTION], "offense_datetime"
    ).drop("valid_to")


def compute_restated_counts(
    staged: DataFrame, offense_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Count incidents per year by their description's category at ``as_of`` and its current category."""
    historical = history.get_versions_as_of(offense_history, as_of).select(
        _DESCRIPTION, F.col(_CATEGORY).alias("category_then")
    )
    current = history.get_current_versions(offense_history).select(
        _DESCRIPTION, F.col(_CATEGORY).alias("category_now")
    )
    counts = (
        filter_by_years(staged, range(MINYEAR, MAXYEAR + 1))
        .groupBy("year", _DESCRIPTION)
        .count()
    )
    categorized = counts.join(historical.join(current, _DESCRIPTION), _DESCRIPTION)
    totals = categorized.groupBy("year", "category_then", "category_now").agg(
        F.sum("count").alias("incidents")
    )
    return totals.withColumn(
        "restated", ~F.col("category_then").eqNullSafe(F.col("category_now"))
    )


def find_mapping_conflicts(staged: DataFrame) -> DataFrame:
    """Return per-category counts for descriptions with multiple categories, which would fail a snapshot."""
    mapping_counts = (
        staged.dropna(subset=_DESCRIPTION)
        .groupBy(_DESCRIPTION, _CATEGORY)
        .agg(F.count("*").alias("incidents"))
    )
    description_stats = mapping_counts.groupBy(_DESCRIPTION).agg(
        F.count("*").alias("categories"),
        most_frequent(_CATEGORY, "incidents").alias("top"),
    )
    conflicts = null_safe_join(
        mapping_counts,
        description_stats.filter(F.col("categories") > 1),
        [_DESCRIPTION],
        "inner",
    )
    return conflicts.select(
        *mapping_counts.columns,
        F.col(_CATEGORY).eqNullSafe(F.col("top")).alias("is_commonest")
    )
