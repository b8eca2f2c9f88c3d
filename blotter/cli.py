"""Run the warehouse's jobs from the command line.

The exit status is 0 on success, 1 if the data made the job fail, and 2 if the arguments are wrong.
"""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.functions.spines import DateSpine
from blotter.operators.checks import find_failing_values, passed
from blotter.operators.merge import compact
from blotter.operators.schema_changes import SchemaChangeError, SchemaPolicy
from blotter.plans import (
    build,
    deliveries,
    fact_loads,
    ingest,
    migration,
    quality,
    reports,
    snapshots,
    transfer,
)
from blotter.plans.backlog import count_cases_by_status
from blotter.plans.feed_report import build_feed_report
from blotter.plans.growing_star import load_star
from blotter.plans.layout import DIM_DATE, RAW
from blotter.plans.load_audit import run_audited_load
from blotter.plans.models import stage_changes
from blotter.plans.parity import compare_targets
from blotter.plans.runs import Run
from blotter.queries import all_queries
from blotter.queries.common import REPORT_ROW_LIMIT, REPORT_YEARS
from blotter.session import get_session
from blotter.sources.calendar import (
    make_calendar,
    read_calendar_csv,
    write_calendar_csv,
)
from blotter.sources.inputs import INCIDENT_FIELDS, SCHEMAS
from blotter.sources.json_lines import read_json_lines, write_json_lines
from blotter.sources.landing import TooManyFieldsError
from blotter.sources.parquet_stage import CountMismatchError, ParquetStage
from blotter.sources.portal import Portal
from blotter.streaming import changes, pages
from blotter.streaming.runner import await_all, read_landing
from blotter.warehouse import TableSpec, Warehouse

log = logging.getLogger("blotter")

APP_TOKEN_ENV_VAR = "BLOTTER_APP_TOKEN"

_MAX_DISPLAY_ROWS = 100
# Errors that the input explains. They are reported in one line; anything else gets its traceback.
_DATA_ERRORS = (
    AnalysisException,
    CountMismatchError,
    FileExistsError,
    FileNotFoundError,
    SchemaChangeError,
    TooManyFieldsError,
    ingest.DownloadError,
    migration.AmbiguousKeyError,
    quality.ChecksFailedError,
)

# Each streaming job, and the input table whose schema its landed files have.
_STREAMS = {
    "fact": (changes.maintain_fact, "incident_changes"),
    "versions": (changes.maintain_versions, "incident_changes"),
    "history": (changes.maintain_history, "incident_changes"),
    "daily-counts": (changes.maintain_daily_counts, "incident_changes"),
    "quality": (changes.maintain_quality_report, "incident_changes"),
    "pages": (pages.maintain_staged_records, "feed_pages"),
}


def _get_target_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.prefix)


def _load_calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_calendar_csv(spark, args.calendar)
        if args.calendar
        else make_calendar(spark)
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load datasets from recorded portal pages into the raw table."""
    load = ingest.load_feed(
        _get_target_warehouse(spark, args),
        spark.read.parquet(args.pages),
        args.datasets,
    )
    sound = load.pulls.filter("status <> 'failed'").select("dataset_id").distinct()
    lacking = set(args.datasets) - {row.dataset_id for row in sound.collect()}
    if lacking:
        log.error("no complete pull of %s", ", ".join(sorted(lacking)))
    return not lacking


def _download(spark: SparkSession, args: Namespace) -> None:
    """Download a dataset from a portal into the raw table. An app token is taken from BLOTTER_APP_TOKEN."""
    portal = Portal(
        args.portal,
        os.environ.get(APP_TOKEN_ENV_VAR),
        args.page_size,
        connections=args.connections,
    )
    ingest.download_feed(
        _get_target_warehouse(spark, args),
        portal,
        args.dataset,
        args.where,
        args.fields,
    )


def _load_json(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw table with the objects in JSON Lines files, unless there are none."""
    loaded = ingest.replace_raw(
        _get_target_warehouse(spark, args),
        read_json_lines(spark, args.files, INCIDENT_FIELDS),
    )
    log.info("loaded %d rows", loaded)


def _dump_json(spark: SparkSession, args: Namespace) -> None:
    """Write the raw table as JSON Lines."""
    write_json_lines(_get_target_warehouse(spark, args).read(RAW), args.out)


def _feed_report(spark: SparkSession, args: Namespace) -> None:
    """Load recorded pages, build the star, and report on each dataset. Without pages, start from the raw table."""
    recorded = spark.read.parquet(args.pages) if args.pages else None
    report = build_feed_report(
        _get_target_warehouse(spark, args),
        recorded,
        REPORT_YEARS,
        REPORT_ROW_LIMIT,
        args.datasets,
    )
    _write_or_show(report.orderBy("dataset_id", "position"), args)


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy Parquet files into a table by column name, skipping rows that don't fit."""
    table = _get_target_warehouse(spark, args).table(TableSpec(args.table))
    ParquetStage(spark, args.files).copy_into(
        table, replace=args.replace or not table.exists
    )


def _load_typed(spark: SparkSession, args: Namespace) -> None:
    """Make a typed copy of the raw table, and keep the rows that don't convert in a rejects table."""
    warehouse = _get_target_warehouse(spark, args)
    transfer.load_typed(warehouse, warehouse.read(RAW))


def _transfer(spark: SparkSession, args: Namespace) -> None:
    """Move the raw table of another warehouse into the target through a Parquet export."""
    transfer.transfer_raw(
        Warehouse(spark, args.source).read(RAW),
        args.stage,
        _get_target_warehouse(spark, args),
    )


def _compare(spark: SparkSession, args: Namespace) -> bool:
    """Compare the target's fact rows and yearly totals with those of another warehouse."""
    parity = compare_targets(
        Warehouse(spark, args.source), _get_target_warehouse(spark, args), REPORT_YEARS
    )
    _write_or_show(parity.totals.orderBy("matches", "year", "offense_category"), args)
    return (
        parity.totals.filter("NOT matches").isEmpty()
        and parity.differing_facts.isEmpty()
    )


def _make_calendar(spark: SparkSession, args: Namespace) -> None:
    """Write a calendar as CSV."""
    write_calendar_csv(make_calendar(spark, args.first, args.last), args.out)


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Replace the date dimension."""
    log.info(
        "loaded %d days",
        _get_target_warehouse(spark, args)
        .table(DIM_DATE)
        .replace(_load_calendar(spark, args)),
    )


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild staging, the dimensions and the fact, and check them afterwards."""
    warehouse = _get_target_warehouse(spark, args)
    if args.raw:
        warehouse.table(RAW).adopt(args.raw)
    return passed(
        build.run_full_build(warehouse, _load_calendar(spark, args), args.today)
    )


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run the regular build: update marts and history only if staging passes its checks."""
    download = spark.read.parquet(args.download) if args.download else None
    run = Run(args.run_at, full_refresh=args.full_refresh)
    outcome = build.run_gated_build(
        _get_target_warehouse(spark, args), download, _load_calendar(spark, args), run
    )
    if outcome is None:
        log.info("the warehouse has already been built up to %s", args.run_at)
    return outcome is None or passed(outcome.checks)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the twenty declared checks on what is stored."""
    warehouse = _get_target_warehouse(spark, args)
    if args.out:
        _write_or_show(
            find_failing_values(
                quality.declared_checks(args.today),
                build.read_check_relations(warehouse),
            ),
            args,
        )
    return passed(build.check_warehouse(warehouse, args.today))


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the raw table's sound records as the fact, and quarantine the others."""
    warehouse = _get_target_warehouse(spark, args)
    quality.publish_with_quarantine(warehouse, warehouse.read(RAW), args.today)


def _load_fact(spark: SparkSession, args: Namespace) -> None:
    """Upsert the raw table's recent rows into the fact."""
    warehouse = _get_target_warehouse(spark, args)
    lookback = timedelta(args.lookback_days)
    raw = warehouse.read(RAW)
    fact_loads.load_fact(
        warehouse, raw, full_refresh=args.full_refresh, lookback=lookback, cap=args.cap
    )


def _load_audited(spark: SparkSession, args: Namespace) -> None:
    """Load the raw table into the fact and the offense history, and account for every row in the load log."""
    warehouse = _get_target_warehouse(spark, args)
    log.info(
        "%s",
        run_audited_load(warehouse, warehouse.read(RAW), Run(args.run_at, args.run_id))
        or "already recorded",
    )


def _load_star(spark: SparkSession, args: Namespace) -> None:
    """Upsert the raw table's recent rows into the fact, and add their new locations and offenses to the dimensions."""
    warehouse = _get_target_warehouse(spark, args)
    load_star(warehouse, warehouse.read(RAW), Run(args.run_at, args.run_id))


def _review(spark: SparkSession, args: Namespace) -> None:
    """Break down one quarter of the stored star, against the same quarter a year before."""
    review = reports.quarter_review(
        _get_target_warehouse(spark, args), args.year, args.quarter
    )
    _write_or_show(review.orderBy("breakdown", "offense_category", "member"), args)


def _backlog(spark: SparkSession, args: Namespace) -> None:
    """Count the delivered incidents in each case status at even steps."""
    spine = DateSpine(args.first, args.last, args.unit, args.every)
    backlog = count_cases_by_status(
        stage_changes(spark.read.parquet(args.changes)), spine
    )
    _write_or_show(backlog.orderBy("as_of_date", "case_status"), args)


def _refresh_months(spark: SparkSession, args: Namespace) -> None:
    """Replace the fact's recent months with the raw table's."""
    warehouse = _get_target_warehouse(spark, args)
    fact_loads.overwrite_recent_months(
        warehouse, warehouse.read(RAW), Run(args.run_at), timedelta(args.lookback_days)
    )


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Apply to the fact the deliveries that it doesn't hold yet."""
    warehouse = _get_target_warehouse(spark, args)
    delivered = spark.read.parquet(args.changes)
    match args.strategy:
        case "merge":
            deliveries.merge_deliveries(
                warehouse, delivered, args.key, args.carry, args.on_schema_change
            )
        case "delete-insert":
            deliveries.delete_insert_deliveries(warehouse, delivered)
        case "append":
            deliveries.append_deliveries(warehouse, delivered)


def _snapshot(spark: SparkSession, args: Namespace) -> bool:
    """Record which category each offense description has in the raw table."""
    warehouse = _get_target_warehouse(spark, args)
    return snapshots.snapshot_offenses(warehouse, warehouse.read(RAW), args.run_at)


def _snapshot_incidents(spark: SparkSession, args: Namespace) -> None:
    """Add a version to the history of each incident that has changed in the raw table."""
    warehouse = _get_target_warehouse(spark, args)
    snapshots.snapshot_incidents(warehouse, warehouse.read(RAW), args.run_at)


def _snapshot_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Add the versions in new deliveries to the history of delivered incidents."""
    snapshots.snapshot_deliveries(
        _get_target_warehouse(spark, args), spark.read.parquet(args.changes)
    )


def _reclassify(spark: SparkSession, args: Namespace) -> None:
    """File all raw rows with one description under another category."""
    transfer.reclassify(
        _get_target_warehouse(spark, args), args.description, args.category
    )


def _migrate_keys(spark: SparkSession, args: Namespace) -> None:
    """Move the star to the current surrogate keys, and store the crosswalk."""
    warehouse = _get_target_warehouse(spark, args)
    migration.migrate_keys(warehouse, warehouse.read(RAW))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from Parquet files as they land."""
    job, source = _STREAMS[args.job]
    await_all(
        job(
            _get_target_warehouse(spark, args),
            read_landing(spark, args.landing, SCHEMAS[source]),
            args.every,
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the warehouse's tables by name."""
    build.register_warehouse(_get_target_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that many appends and upserts have left."""
    for table in _get_target_warehouse(spark, args).tables():
        compact(table)


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses any more. Nothing is deleted."""
    for table in _get_target_warehouse(spark, args).tables():
        for folder in table.unused_folders():
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _filled(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _prefix(text: str) -> str:
    if text and not (text.isascii() and text.isidentifier()):
        raise argparse.ArgumentTypeError(
            "use only letters, digits and underscores, and no digit first"
        )
    return text


def _local_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo:
        raise argparse.ArgumentTypeError("give a local time, without a zone")
    return moment


# Options that several commands have.
_OPTIONS = {
    "--calendar": {
        "help": "a calendar CSV file; by default 2015 to 2030 are generated"
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild the fact from scratch"},
    "--lookback-days": {
        "type": float,
        "default": fact_loads.LOOKBACK.days,
        "help": "how late a row may come",
    },
    "--out": {
        "help": "write all rows to this new folder as Parquet instead of showing the first ones"
    },
    "--run-at": {
        "type": _local_time,
        "required": True,
        "help": "the time of the run, such as 2023-06-12T06:00",
    },
    "--run-id": {
        "type": int,
        "default": 0,
        "help": "the number under which the run is recorded",
    },
    "--source": {
        "type": _filled,
        "required": True,
        "help": "the root folder of the other warehouse",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "later dates count as future; by default the current date",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *options: str, target: bool = True) -> Callable:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        if target:
            added.add_argument(
                "--target",
                type=_filled,
                required=True,
                help="the warehouse's root folder",
            )
            added.add_argument(
                "--prefix",
                type=_prefix,
                default="",
                help="put before the names of its namespaces",
            )
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added.add_argument

    argument = command(_ingest)
    argument("--pages", required=True, help="Parquet files of recorded pages")
    argument("--datasets", type=_filled, nargs="+", required=True)

    argument = command(_download)
    argument("--portal", type=_filled, required=True, help="the portal's base URL")
    argument("--dataset", type=_filled, required=True)
    argument("--where", help="a condition for the portal to apply")
    argument("--fields", nargs="+", help="the fields to ask for; by default all")
    argument("--page-size", type=int, default=Portal.page_size)
    argument(
        "--connections",
        type=int,
        default=Portal.connections,
        help="how many requests may run at once",
    )

    argument = command(_load_json)
    argument("--files", required=True)

    argument = command(_dump_json)
    argument("--out", required=True, help="a new folder")

    argument = command(_feed_report, "--out")
    argument("--pages", help="Parquet files of recorded pages")
    argument("--datasets", nargs="+", help="by default all")

    argument = command(_copy)
    argument("--files", nargs="+", required=True)
    argument("--table", default=RAW.name)
    argument(
        "--replace",
        action="store_true",
        help="take the files' columns and drop the stored rows",
    )

    command(_load_typed)

    argument = command(_transfer, "--source")
    argument(
        "--stage",
        type=_filled,
        required=True,
        help="a folder that both sides can reach",
    )

    command(_compare, "--source", "--out")

    argument = command(_make_calendar, target=False)
    argument("--first", type=date.fromisoformat, required=True)
    argument("--last", type=date.fromisoformat, required=True)
    argument("--out", required=True, help="a new folder")

    command(_seed, "--calendar")

    argument = command(_build, "--calendar", "--today")
    argument(
        "--raw", help="Parquet files to use as the raw table; by default the stored one"
    )

    argument = command(_run, "--run-at", "--full-refresh", "--calendar")
    argument("--download", help="Parquet files that replace the raw table first")

    argument = command(_check, "--today")
    argument("--out", help="write the failing values to this new folder")

    command(_quarantine, "--today")

    argument = command(_load_fact, "--full-refresh", "--lookback-days")
    argument(
        "--cap",
        type=_local_time,
        help="stored times after this one don't raise the cutoff",
    )

    command(_load_audited, "--run-at", "--run-id")
    command(_load_star, "--run-at", "--run-id")

    argument = command(_review, "--out")
    argument("--year", type=int, required=True)
    argument("--quarter", type=int, choices=range(1, 5), required=True)

    argument = command(_backlog, "--out", target=False)
    argument("--changes", required=True, help="Parquet files of numbered deliveries")
    argument("--first", type=date.fromisoformat, required=True)
    argument("--last", type=date.fromisoformat, required=True)
    argument("--unit", choices=["day", "week", "month"], default="week")
    argument("--every", type=_positive, default=1, help="how many units make a step")

    command(_refresh_months, "--run-at", "--lookback-days")

    argument = command(_deliver)
    argument("--changes", required=True, help="Parquet files of numbered deliveries")
    argument(
        "--strategy", choices=["merge", "delete-insert", "append"], default="merge"
    )
    argument(
        "--key",
        nargs="+",
        default=fact_loads.FACT_KEY,
        help="for merge: the columns that identify a row",
    )
    argument(
        "--carry",
        nargs="+",
        default=(),
        help="for merge: further columns to keep, such as case_status",
    )
    argument(
        "--on-schema-change",
        type=SchemaPolicy,
        choices=SchemaPolicy,
        default=SchemaPolicy.APPEND_NEW_COLUMNS,
    )

    command(_snapshot, "--run-at")
    command(_snapshot_incidents, "--run-at")

    argument = command(_snapshot_deliveries)
    argument("--changes", required=True, help="Parquet files of numbered deliveries")

    argument = command(_reclassify)
    argument("--description", required=True)
    argument("--category", required=True)

    command(_migrate_keys)

    argument = command(_stream)
    argument("job", choices=_STREAMS)
    argument("--landing", required=True, help="the folder in which files land")
    argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default stop once caught up",
    )

    argument = command(_sql, "--out")
    argument("statement")

    command(_compact)
    command(_unused_folders)

    argument = command(_query, "--out", target=False)
    argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    argument("--data", required=True, help="the folder that holds the input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            1
            if args.handler(SparkSession.getActiveSession() or get_session(), args)
            is False
            else 0
        )
    except _DATA_ERRORS as error:
        log.error("%s", str(error).partition("\n")[0])
        return 1
