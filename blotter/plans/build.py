"""Build the warehouse from the raw table, either in full or incrementally, gated by staging checks."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.keys import CURRENT_KEY_FORMAT, KeyFormat
from blotter.functions.literals import create_literal_df
from blotter.operators.checks import CheckResult, find_orphans, passed, run_checks
from blotter.operators.merge import insert
from blotter.plans.fact_loads import FactLoad, load_fact
from blotter.plans.ingest import replace_raw
from blotter.plans.layout import (
    BUILD_LOG,
    DIM_DATE,
    DIM_LOCATION,
    DIM_OFFENSE,
    FACT,
    OFFENSE_HISTORY,
    RAW,
    STAGING_VIEW,
)
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    build_dimension_rows,
    build_fact_rows,
    join_star,
    stage,
    staging_columns,
)
from blotter.plans.quality import (
    declared_checks,
    foreign_key_checks,
    mart_checks,
    staging_checks,
)
from blotter.plans.runs import Run, list_runs
from blotter.plans.snapshots import snapshot_offenses
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS = {
    "fact": FACT,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_offense": DIM_OFFENSE,
}

# Maps each row count column in the build log to the table it counts.
_ROW_COUNT_TABLES = {
    "fact_rows": FACT,
    "location_rows": DIM_LOCATION,
    "offense_rows": DIM_OFFENSE,
    "history_rows": OFFENSE_HISTORY,
}
# Build log columns that summarize a run.
LOG_SUMMARY_COLUMNS = (
    "run_id",
    "status",
    "staging_failures",
    *_ROW_COUNT_TABLES,
    "orphan_facts",
)
_LOG_SCHEMA = f"""
    run_id bigint, run_at timestamp_ntz, status string, staging_failures bigint,
    {", ".join(f"{column} bigint" for column in _ROW_COUNT_TABLES)}, orphan_facts bigint,
    cutoff timestamp_ntz, set_aside_rows bigint, snapshot_status string,
    checks array<struct<
        relation: string, check_name: string, column_name: string, severity: string, failures: bigint, status: string
    >>
"""


@dataclass(frozen=True)
class BuildResult:
    """The status of a gated build (empty, blocked or published), its check results, and the final row counts.

    A published build also reports the fact load's cutoff, the number of rows rejected for a null id, and whether the
    offense snapshot was applied or refused.
    """

    status: str
    checks: list[CheckResult]
    stored: dict[str, int]
    cutoff: datetime | None = None
    set_aside_rows: int | None = None
    snapshot_status: str | None = None


def create_staging_view(warehouse: Warehouse, carry: Sequence[str] = ()) -> None:
    """Define staging as a view, so that it always reflects the current raw table."""
    raw = warehouse.table(RAW)
    if not warehouse.spark.catalog.tableExists(raw.name):
        raw.register()
    warehouse.create_view(
        STAGING_VIEW, f"SELECT {', '.join(staging_columns(carry))} FROM {raw.name}"
    )


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the warehouse's tables and staging view in the session catalog so they can be queried by name."""
    for table in warehouse.tables():
        table.register()
    if warehouse.table(RAW).exists:
        create_staging_view(warehouse)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the fact and dimension tables, keyed by the relation names that the checks use."""
    return {name: warehouse.read(spec) for name, spec in MARTS.items()}


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to its dimensions."""
    marts = read_marts(warehouse)
    return join_star(
        marts["fact"], marts["dim_date"], marts["dim_location"], marts["dim_offense"]
    )


def get_dimension_write_jobs(
    warehouse: Warehouse, raw: DataFrame, key_format: KeyFormat = CURRENT_KEY_FORMAT
) -> list[Callable[[], int]]:
    """Return independent jobs that rebuild the location and offense dimensions."""
    return [
        lambda: warehouse.table(DIM_LOCATION).replace(
            build_dimension_rows(LOCATION, raw, key_format)
        ),
        lambda: warehouse.table(DIM_OFFENSE).replace(
            build_dimension_rows(OFFENSE, raw, key_format)
        ),
    ]


def build_star(
    warehouse: Warehouse, calendar: DataFrame, carry: Sequence[str] = ()
) -> None:
    """Rebuild staging and the star schema from the raw table, passing ``carry`` columns through to the fact table."""
    create_staging_view(warehouse, carry)
    raw = warehouse.read(RAW)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FACT).replace(
            build_fact_rows(stage(raw, carry), carry)
        ),
        lambda: warehouse.table(DIM_DATE).replace(calendar),
        *get_dimension_write_jobs(warehouse, raw),
    )


def read_check_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all relations used by the twenty declared checks."""
    return {"staging": stage(warehouse.read(RAW)), **read_marts(warehouse)}


def check_warehouse(
    warehouse: Warehouse, today: date | None = None
) -> list[CheckResult]:
    """Run the twenty declared checks against the stored tables."""
    return run_checks(declared_checks(today), read_check_relations(warehouse))


def run_full_build(
    warehouse: Warehouse, calendar: DataFrame, today: date | None = None
) -> list[CheckResult]:
    """Rebuild every layer, then run the checks. The checks are non-blocking, so invalid rows are kept."""
    build_star(warehouse, calendar)
    return check_warehouse(warehouse, today)


def run_gated_build(
    warehouse: Warehouse,
    download: DataFrame | None,
    calendar: DataFrame | None,
    run: Run,
) -> BuildResult | None:
    """Run the regular build: load the raw table, then update marts and history only if the staging checks pass.

    If ``download`` or ``calendar`` is None, the stored one is used. Each step is idempotent or records its
    completion, and the build log entry is written last, so an interrupted run is safe to retry. Returns
    None if the run is already in the log.
    """
    build_log = warehouse.table(BUILD_LOG)
    if run.is_applied_to(build_log):
        return None

    status, staging_results = _load_and_validate_raw(
        warehouse, download, run.run_at.date()
    )
    if status == "published":
        publish_details = _publish(warehouse, calendar, run)
        marts = read_marts(warehouse)
        mart_results, row_counts = run_concurrently(
            warehouse.spark,
            lambda: run_checks(mart_checks(), marts),
            lambda: _count_rows(warehouse),
        )
        build = BuildResult(
            status,
            staging_results + mart_results,
            row_counts | {"orphan_facts": _count_orphans(warehouse, mart_results)},
            **publish_details,
        )
    elif build_log.marks.get("releases") == _get_table_versions(warehouse):
        build = BuildResult(status, staging_results, build_log.marks["stored"])
    else:
        build = BuildResult(
            status,
            staging_results,
            _count_rows(warehouse) | {"orphan_facts": _count_orphans(warehouse)},
        )

    count_metadata = {
        "releases": _get_table_versions(warehouse),
        "stored": build.stored,
    }
    insert(
        build_log,
        _create_log_df(warehouse.spark, {run: build}),
        marks=run.marks | count_metadata,
    )
    log.info("run of %s: %s, %s", run.run_at, build.status, build.stored)
    return build


def replay_gated_builds(
    warehouse: Warehouse, extracts: DataFrame, run_log: DataFrame, calendar: DataFrame
) -> None:
    """Run a gated build for each logged download in chronological order, resuming from the first unfinished run."""
    pending_calendar = calendar
    for run in list_runs(run_log):
        build = run_gated_build(
            warehouse, run.download(extracts), pending_calendar, run
        )
        if build and build.status == "published":
            pending_calendar = None


def read_build_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed gated build, or an empty DataFrame if there are none."""
    build_log = warehouse.table(BUILD_LOG)
    return build_log.read() if build_log.exists else _create_log_df(warehouse.spark, {})


def _load_and_validate_raw(
    warehouse: Warehouse, download: DataFrame | None, today: date
) -> tuple[str, list[CheckResult]]:
    """Run the raw load and staging checks concurrently, as they are independent, and return the status and results."""
    staged = stage(warehouse.read(RAW) if download is None else download)
    loaded, results = run_concurrently(
        warehouse.spark,
        lambda: download is None or replace_raw(warehouse, download),
        lambda: run_checks(staging_checks(today), {"staging": staged}),
    )
    if not loaded:
        return "empty", []
    create_staging_view(warehouse)
    return "published" if passed(results) else "blocked", results


def _publish(warehouse: Warehouse, calendar: DataFrame | None, run: Run) -> dict:
    """Update the marts and the history, and return the `BuildResult` fields specific to a published build."""
    raw = warehouse.read(RAW)
    jobs = [
        lambda: snapshot_offenses(warehouse, raw, run.run_at),
        *get_dimension_write_jobs(warehouse, raw),
    ]
    if calendar is not None:
        jobs.append(lambda: warehouse.table(DIM_DATE).replace(calendar))
    if not run.is_applied_to(warehouse.table(FACT)):
        jobs.append(
            lambda: load_fact(
                warehouse, raw, full_refresh=run.full_refresh, marks=run.marks
            )
        )
    snapshot_applied, *_ = run_concurrently(warehouse.spark, *jobs)
    load = FactLoad.last_of(warehouse.table(FACT))
    return {
        "cutoff": load.cutoff,
        "set_aside_rows": load.merge.set_aside,
        "snapshot_status": "applied" if snapshot_applied else "refused",
    }


def _get_table_versions(warehouse: Warehouse) -> list[int]:
    """Return the mart and history table versions. Cached counts remain valid while these are unchanged."""
    return [
        warehouse.table(spec).releases
        for spec in (DIM_DATE, *_ROW_COUNT_TABLES.values())
    ]


def _count_rows(warehouse: Warehouse) -> dict[str, int]:
    tables = {
        column: warehouse.table(spec) for column, spec in _ROW_COUNT_TABLES.items()
    }
    labelled_dfs = [
        table.read().select(F.lit(column).alias("name"))
        for column, table in tables.items()
        if table.exists
    ]
    counts = (
        reduce(DataFrame.union, labelled_dfs).groupBy("name").count().collect()
        if labelled_dfs
        else []
    )
    return dict.fromkeys(_ROW_COUNT_TABLES, 0) | dict(counts)


def _count_orphans(warehouse: Warehouse, results: Sequence[CheckResult] = ()) -> int:
    """Count fact rows with an unmatched foreign key. Reuses the mart check results unless multiple keys fail."""
    failures = [
        result.failures
        for result in results
        if result.check_name == "relationships" and result.failures
    ]
    if results and len(failures) < 2:
        return sum(failures)
    if not all(warehouse.table(spec).exists for spec in MARTS.values()):
        return 0
    return find_orphans(foreign_key_checks(), read_marts(warehouse)).count()


def _create_log_df(spark: SparkSession, builds: Mapping[Run, BuildResult]) -> DataFrame:
    entries = [
        {
            **asdict(run),
            **asdict(build),
            **build.stored,
            "staging_failures": sum(
                result.failures
                for result in build.checks
                if result.relation == "staging"
            ),
        }
        for run, build in builds.items()
    ]
    return create_literal_df(spark, entries, _LOG_SCHEMA)
