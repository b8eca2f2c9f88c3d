"""Load the fact table incrementally from successive full downloads.

A load processes only rows at or after the *cutoff*: the latest stored incident time (the high-water mark) minus a
lookback window for late-arriving data. This is cheap, but it misses rows that arrive even later, updates to old rows,
and source deletions. `find_missed_rows` and `detect_drift` report what was missed, and a full refresh recovers it.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import month_key_sql
from blotter.functions.literals import timestamp_ntz_literal
from blotter.operators.compare import diff_by_key
from blotter.operators.grouping import latest_per_key
from blotter.operators.joins import null_safe_join
from blotter.operators.merge import Merge, upsert
from blotter.operators.schema_changes import conform_to_schema
from blotter.plans.layout import (
    AFTER_CALENDAR,
    BEFORE_CALENDAR,
    FACT,
    partition_of_month,
)
from blotter.plans.models import (
    STAGING_SQL,
    build_fact_rows,
    prefilter_by_years,
    stage,
    with_row_id,
)
from blotter.plans.runs import Run, list_downloads
from blotter.scratch import materialize, scratch_scope
from blotter.warehouse import CommitMetadata, Table, Warehouse

log = logging.getLogger(__name__)

LOOKBACK = timedelta(days=7)
# Default high-water mark for an empty fact table.
MIN_TIMESTAMP = datetime(1900, 1, 1)

FACT_KEY = ("incident_id",)

# Commit metadata for a fact table that was created empty. It has no cutoff, unlike one left empty by a load.
_NEVER_LOADED = {"never_loaded": True}


@dataclass(frozen=True)
class FactLoad:
    """The result of one fact table load. ``cutoff`` is None for a full load."""

    cutoff: datetime | None
    merge: Merge
    fact_after: Table

    @classmethod
    def last_of(cls, fact: Table) -> "FactLoad":
        """Read the latest load's result from commit metadata, so it can be reported even after an interruption."""
        cutoff = fact.marks.get("cutoff")
        return cls(cutoff and datetime.fromisoformat(cutoff), Merge.last_of(fact), fact)


def prepare_fact_batch(raw: DataFrame) -> DataFrame:
    """Build fact rows from a download, with a ``row_id`` so that deduplication keeps the later record."""
    return build_fact_rows(stage(with_row_id(raw), ["row_id"]), ["row_id"])


def _filter_since(raw: DataFrame, start: datetime) -> DataFrame:
    """Return raw rows with an offense time at or after ``start``. The scan skips earlier years without parsing them."""
    recent_rows = prefilter_by_years(raw, range(start.year, datetime.max.year + 1))
    return recent_rows.filter(
        F.expr(STAGING_SQL["offense_datetime"]) >= timestamp_ntz_literal(start)
    )


def find_cutoff(
    fact: Table, lookback: timedelta = LOOKBACK, cap: datetime | None = None
) -> datetime:
    """Return the latest stored offense time, ignoring any after ``cap``, minus ``lookback``."""
    partitions = None
    if fact.is_partitioned:
        months = sorted({month for month in fact.folders.values() if month is not None})
        partitions = months[-1:]
        if cap:
            # Every row in the cap's partition may be later than the cap, so read the previous partition too.
            partitions = [
                month
                for month in months
                if month <= partition_of_month(cap.year * 100 + cap.month)
            ][-2:]
    rows = fact.read(partitions)
    if cap:
        rows = rows.filter(F.col("offense_datetime") <= timestamp_ntz_literal(cap))
    high_water_mark = rows.agg(F.max("offense_datetime")).first()[0] or MIN_TIMESTAMP
    return max(high_water_mark, datetime.min + lookback) - lookback


def select_incremental_rows(
    fact: Table,
    raw: DataFrame,
    lookback: timedelta = LOOKBACK,
    cap: datetime | None = None,
) -> tuple[DataFrame, datetime | None]:
    """Return the raw rows and cutoff for the next load. The initial load has no cutoff and includes all rows."""
    if not fact.exists or fact.marks == _NEVER_LOADED:
        return raw, None
    cutoff = find_cutoff(fact, lookback, cap)
    return _filter_since(raw, cutoff), cutoff


def upsert_fact_batch(
    fact: Table, batch: DataFrame, cutoff: datetime | None, marks: CommitMetadata | None
) -> FactLoad:
    """Upsert fact rows, which must include ``row_id``. If ``cutoff`` is None, they replace all existing rows."""
    log.info(
        "%s: %s",
        fact.name,
        f"loading rows from {cutoff} on" if cutoff else "building from scratch",
    )
    marks = {**(marks or {}), "cutoff": cutoff and cutoff.isoformat()}
    upsert(
        fact,
        batch,
        FACT_KEY,
        order=["row_id"],
        discard=["row_id"],
        from_scratch=not cutoff,
        marks=marks,
    )
    return FactLoad.last_of(fact)


def create_fact_if_absent(warehouse: Warehouse, template_df: DataFrame) -> None:
    """Create an empty fact table if none exists, so it can be queried before the first non-empty download."""
    fact = warehouse.table(FACT)
    if not fact.exists:
        fact.replace(build_fact_rows(stage(template_df.limit(0))), _NEVER_LOADED)


def load_fact(
    warehouse: Warehouse,
    raw: DataFrame,
    *,
    full_refresh: bool = False,
    lookback: timedelta = LOOKBACK,
    cap: datetime | None = None,
    marks: CommitMetadata | None = None,
) -> FactLoad:
    """Upsert a download's recent rows into the fact table, or all rows on the initial load or a ``full_refresh``.

    A single stored incident with a mistyped future year would push every later cutoff past all valid rows. Pass
    the run's timestamp as ``cap`` to prevent this.
    """
    fact = warehouse.table(FACT)
    rows_to_load, cutoff = (
        (raw, None)
        if full_refresh
        else select_incremental_rows(fact, raw, lookback, cap)
    )
    return upsert_fact_batch(fact, prepare_fact_batch(rows_to_load), cutoff, marks)


def replay_fact_loads(
    warehouse: Warehouse,
    extracts: DataFrame,
    run_log: DataFrame,
    *,
    refresh_when_flagged: bool = False,
    capped: bool = False,
    lookback: timedelta = LOOKBACK,
) -> dict[Run, FactLoad]:
    """Load every logged download not yet applied to the fact table, in chronological order.

    If all downloads so far were empty, an empty fact table is created so that it can still be queried.
    """
    loads, fact_before = {}, warehouse.table(FACT)
    for run, download in list_downloads(extracts, run_log):
        if not run.is_applied_to(fact_before):
            loads[run] = load_fact(
                warehouse,
                download,
                full_refresh=refresh_when_flagged and run.full_refresh,
                lookback=lookback,
                cap=run.run_at if capped else None,
                marks=run.marks,
            )
    create_fact_if_absent(warehouse, extracts)
    return loads


def find_missed_rows(extracts: DataFrame, loads: Mapping[Run, FactLoad]) -> DataFrame:
    """Return records excluded by each load's cutoff whose incidents were not in the fact table after that load."""
    offense_time = F.col("offense_datetime")
    records = stage(extracts, ["run_id", "row_id"]).select(
        "run_id", "row_id", "incident_id", offense_time
    )
    missed_rows = records.limit(0).withColumn("cutoff", timestamp_ntz_literal(None))
    for run, load in loads.items():
        if load.cutoff:
            source_rows = (
                run.download(records)
                .dropna(subset="incident_id")
                .withColumn("cutoff", timestamp_ntz_literal(load.cutoff))
            )
            excluded_rows = source_rows.filter(
                F.coalesce(offense_time < F.col("cutoff"), F.lit(True))
            )
            missed_rows = missed_rows.unionByName(
                null_safe_join(
                    excluded_rows, load.fact_after.read(), FACT_KEY, "left_anti"
                )
            )
    return missed_rows.distinct().withColumn(
        "reason", F.when(offense_time.isNull(), "no_time").otherwise("before_cutoff")
    )


def detect_drift(fact_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Return incidents that differ between ``fact_df`` and a full rebuild, labelled missing, withdrawn or stale."""
    rebuilt_df = latest_per_key(
        prepare_fact_batch(raw).dropna(subset="incident_id"), FACT_KEY, ["row_id"]
    ).drop("row_id")
    drift_type = (
        F.when(F.col("before").isNull(), "missing")
        .when(F.col("after").isNull(), "withdrawn")
        .otherwise("stale")
    )
    return diff_by_key(fact_df.select(rebuilt_df.columns), rebuilt_df, FACT_KEY).select(
        "incident_id",
        drift_type.alias("drift"),
        F.col("before.offense_datetime").alias("stored_datetime"),
        F.col("after.offense_datetime").alias("rebuilt_datetime"),
    )


def overwrite_recent_months(
    warehouse: Warehouse, raw: DataFrame, run: Run, lookback: timedelta = LOOKBACK
) -> None:
    """Overwrite whole months of the fact table from a download, starting at the cutoff's month.

    The initial load writes all months. There is no join on id, so the only existing rows read are the latest month,
    to find the cutoff, and any months that share a partition with an overwritten one. A refresh can move the cutoff,
    so runs that were already applied are skipped.
    """
    fact = warehouse.table(FACT)
    if run.is_applied_to(fact):
        log.info("%s already reflects the run of %s", fact.name, run.run_at)
        return
    if not fact.exists:
        fact.replace(build_fact_rows(stage(raw)), run.marks)
        return
    if not fact.is_partitioned:
        fact.rewrite(fact.read())
    cutoff = find_cutoff(fact, lookback)
    recent_rows = build_fact_rows(
        stage(_filter_since(raw, datetime(cutoff.year, cutoff.month, 1)))
    )
    with scratch_scope(warehouse.spark):
        recent_rows = materialize(conform_to_schema(recent_rows, fact.schema), "months")
        month = F.expr(month_key_sql("offense_datetime"))
        months = [row[0] for row in recent_rows.select(month).distinct().collect()]
        overflow_partitions = {BEFORE_CALENDAR, AFTER_CALENDAR}.intersection(
            map(partition_of_month, months)
        )
        fact.overwrite_partitions(
            recent_rows.union(
                fact.read(overflow_partitions).filter(~month.isin(months))
            ),
            run.marks,
        )
