"""Audited loads that log reconciled source row counts and the changes made to the fact and offense history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import timestamp_ntz_literal, create_literal_df
from blotter.operators.merge import Merge
from blotter.plans.fact_loads import FactLoad, load_fact
from blotter.plans.layout import FACT, LOAD_LOG, OFFENSE_HISTORY
from blotter.plans.runs import Run, list_runs
from blotter.plans.snapshots import snapshot_offenses
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse

_LOG_SCHEMA = """
    run_id bigint, cutoff timestamp_ntz, source_rows bigint, skipped_rows bigint, null_id_rows bigint,
    duplicate_rows bigint, inserted_rows bigint, replaced_rows bigint, fact_rows bigint, snapshot_status string,
    versions_opened bigint, versions_closed bigint, run_at timestamp_ntz
"""


def run_audited_load(warehouse: Warehouse, extract: DataFrame, run: Run) -> dict | None:
    """Load ``extract`` into the fact and offense history tables, and append the run's entry to the load log.

    A rejected snapshot does not block the fact load. The entry is written last, from metadata committed with each
    table's rows, so an interrupted run can be retried and is logged once. Returns None if the run is already logged.
    """
    load_log = warehouse.table(LOAD_LOG)
    if run.is_applied_to(load_log):
        return None
    source_count = extract.count()
    fact_metrics, snapshot_metrics = run_concurrently(
        warehouse.spark,
        lambda: _load_fact(warehouse, extract, source_count, run),
        lambda: _take_snapshot(warehouse, extract, source_count, run),
    )
    entry = {
        "run_id": run.run_id,
        "run_at": run.run_at,
        "source_rows": source_count,
        **fact_metrics,
        **snapshot_metrics,
    }
    load_log.append(create_literal_df(warehouse.spark, [entry], _LOG_SCHEMA), run.marks)
    return entry


def replay_audited_loads(
    warehouse: Warehouse, extracts: DataFrame, run_log: DataFrame
) -> None:
    """Replay the runs in ``run_log`` chronologically, resuming from the first one missing from the load log."""
    for run in list_runs(run_log):
        run_audited_load(warehouse, run.download(extracts), run)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed run, or an empty DataFrame if no run has completed."""
    load_log = warehouse.table(LOAD_LOG)
    return (
        load_log.read()
        if load_log.exists
        else create_literal_df(warehouse.spark, [], _LOG_SCHEMA)
    )


def _load_fact(
    warehouse: Warehouse, extract: DataFrame, source_count: int, run: Run
) -> dict:
    cutoff, merge = None, Merge()
    if source_count and not run.is_applied_to(warehouse.table(FACT)):
        load_fact(warehouse, extract, marks=run.marks)
    fact = warehouse.table(FACT)
    if run.is_latest_in(fact):
        last_load = FactLoad.last_of(fact)
        cutoff, merge = last_load.cutoff, last_load.merge
    return {
        "cutoff": cutoff,
        "skipped_rows": source_count
        - merge.set_aside
        - merge.outranked
        - merge.inserted
        - merge.matched,
        "null_id_rows": merge.set_aside,
        "duplicate_rows": merge.outranked,
        "inserted_rows": merge.inserted,
        "replaced_rows": merge.matched,
        "fact_rows": fact.read().count() if fact.exists else 0,
    }


def _take_snapshot(
    warehouse: Warehouse, extract: DataFrame, source_count: int, run: Run
) -> dict:
    versions_opened = versions_closed = 0
    if not source_count:
        status = "empty"
    elif not snapshot_offenses(warehouse, extract, run.run_at):
        status = "refused"
    else:
        status = "applied"
        count_exprs = (
            F.count_if(F.col(name) == timestamp_ntz_literal(run.run_at))
            for name in ("valid_from", "valid_to")
        )
        versions_opened, versions_closed = (
            warehouse.read(OFFENSE_HISTORY).agg(*count_exprs).first()
        )
    return {
        "snapshot_status": status,
        "versions_opened": versions_opened,
        "versions_closed": versions_closed,
    }
