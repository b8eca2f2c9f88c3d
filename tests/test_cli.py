"""End-to-end CLI tests, from ingesting recorded pages or a download to running reports."""

import pytest

from blotter.cli import main
from blotter.plans.layout import (
    DELIVERED_HISTORY,
    DIM_DATE,
    FACT,
    INCIDENT_HISTORY,
    LOAD_LOG,
    OFFENSE_HISTORY,
    QUARANTINE,
    RAW,
    RAW_TYPED,
)
from blotter.streaming.changes import LIVE_FACT
from tests.builders import (
    make_change,
    make_incident,
    make_page,
    make_feed_record,
    write_parquet_file,
)


@pytest.fixture
def run(warehouse):
    return lambda *arguments: main(
        [*arguments, "--target", warehouse.root, "--prefix", warehouse.prefix]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["ingest", "--pages", "p", "--target", "t"],
        ["ingest", "--pages", "p", "--datasets", "a"],
        ["ingest", "--pages", "p", "--datasets", "a", "--target", ""],
        ["check", "--target", "t", "--prefix", "a-b"],
        ["snapshot", "--target", "t", "--run-at", "2023-01-01T00:00Z"],
    ],
)
def test_missing_or_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_pipeline_from_page_ingestion_to_sql_query(run, warehouse, tmp_path, capsys):
    rows = [
        make_page("a", 1, 0, [make_feed_record("1", offense_category="Arson")]),
        make_page("b", 1, 0, None),
    ]
    pages_path = write_parquet_file(tmp_path / "pages.parquet", "feed_pages", *rows)
    assert (
        run("check")
        == run("build", "--raw", str(tmp_path / "absent"))
        == run("sql", "SELECT nope")
        == 1
    )
    assert run("ingest", "--pages", pages_path, "--datasets", "a", "b", "absent") == 1
    assert run("feed-report") == 0
    assert "arson" in capsys.readouterr().out
    assert run("check") == 0
    assert run("run", "--run-at", "2023-02-01") == 0
    assert run("snapshot-incidents", "--run-at", "2023-02-01") == run("load-typed") == 0
    assert (
        warehouse.read(INCIDENT_HISTORY).count()
        == warehouse.read(RAW_TYPED).count()
        == 1
    )
    assert run("quarantine", "--today", "2020-01-01") == 0
    assert warehouse.read(QUARANTINE).first().outcome == "future_date"
    assert (
        run(
            "sql",
            f"SELECT upper(offense_category) FROM {warehouse.prefix}staging.incidents",
        )
        == 0
    )
    assert "ARSON" in capsys.readouterr().out


def test_audited_and_incremental_loads_and_reports(run, warehouse, tmp_path, capsys):
    raw_path = write_parquet_file(
        tmp_path / "raw.parquet", "raw_incidents", make_incident(1, "a")
    )
    assert run("copy", "--files", raw_path) == run("seed") == 0
    assert run("load-star", "--run-at", "2023-04-01") == 0
    for _ in range(2):
        assert run("load-audited", "--run-at", "2023-05-01", "--run-id", "7") == 0
    assert warehouse.read(LOAD_LOG).select("run_id", "replaced_rows").collect() == [
        (7, 1)
    ]
    assert run("review", "--year", "2023", "--quarter", "1") == 0
    assert "shoplifting" in capsys.readouterr().out

    changes_path = write_parquet_file(
        tmp_path / "changes.parquet",
        "incident_changes",
        make_change(1, 1, "b", "2026-01-01"),
    )
    assert (
        main(
            [
                "backlog",
                "--changes",
                changes_path,
                "--first",
                "2026-01-01",
                "--last",
                "2026-02-01",
                "--every",
                "2",
            ]
        )
        == 0
    )
    assert "2 weeks|2026-01-29" in capsys.readouterr().out


def test_warehouse_maintenance_commands(run, warehouse, tmp_path, capsys):
    raw_path = write_parquet_file(
        tmp_path / "raw.parquet", "raw_incidents", make_incident(1, "a")
    )
    changes_path = write_parquet_file(
        tmp_path / "changes.parquet",
        "incident_changes",
        make_change(1, 1, "b", "2026-01-01"),
    )
    assert run("run", "--download", raw_path, "--run-at", "2023-01-01") == 1
    assert (
        run("run", "--download", raw_path, "--run-at", "2023-04-01", "--full-refresh")
        == 0
    )
    assert (
        run("reclassify", "--description", "shoplifting", "--category", "retail") == 0
    )
    assert run("snapshot", "--run-at", "2023-05-01") == 0
    assert warehouse.read(OFFENSE_HISTORY).count() == 2
    assert (
        run("load-fact", "--lookback-days", "1")
        == run("refresh-months", "--run-at", "2023-06-01")
        == 0
    )
    assert run("check", "--out", str(tmp_path / "failing")) == run("migrate-keys") == 1
    assert (
        warehouse.spark.read.parquet(str(tmp_path / "failing")).first().column_name
        == "offense_key"
    )
    assert run("build") == run("migrate-keys") == 0
    assert run("deliver", "--changes", changes_path, "--strategy", "append") == 0
    assert warehouse.read(FACT).count() == 2
    assert (
        run("stream", "fact", "--landing", changes_path)
        == run("snapshot-deliveries", "--changes", changes_path)
        == 0
    )
    assert (
        warehouse.read(LIVE_FACT).count()
        == warehouse.read(DELIVERED_HISTORY).count()
        == 1
    )
    assert run("compact") == run("unused-folders") == 0
    assert "/marts/fct_incidents/data/" in capsys.readouterr().out


def test_transfer_to_second_warehouse_and_compare(
    run, warehouse, new_warehouse, tmp_path
):
    raw_path = write_parquet_file(
        tmp_path / "raw.parquet", "raw_incidents", make_incident(1, "a")
    )
    source = new_warehouse()
    calendar_path = str(tmp_path / "calendar")
    assert (
        main(
            [
                "make-calendar",
                "--first",
                "2023-03-01",
                "--last",
                "2023-03-02",
                "--out",
                calendar_path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "build",
                "--raw",
                raw_path,
                "--calendar",
                calendar_path,
                "--target",
                source.root,
                "--prefix",
                source.prefix,
            ]
        )
        == 0
    )
    assert (
        run("transfer", "--source", source.root, "--stage", str(tmp_path / "stage"))
        == run("build")
        == 0
    )
    assert run("compare", "--source", source.root) == 0
    assert (
        run("seed", "--calendar", calendar_path)
        == run("copy", "--files", raw_path)
        == 0
    )
    assert warehouse.read(DIM_DATE).count() == warehouse.read(RAW).count() == 2
    assert (
        run("dump-json", "--out", dump_path := str(tmp_path / "dump"))
        == run("load-json", "--files", dump_path)
        == 0
    )
    assert run("build") == run("compare", "--source", source.root) == 1


def test_query_writes_results_to_parquet(spark, test_data, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "incidents_by_year_category",
                "--data",
                str(test_data / "sf0.001"),
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 20
