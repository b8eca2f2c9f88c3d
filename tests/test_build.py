"""End-to-end tests for warehouse builds."""

from datetime import date
from unittest.mock import patch

import pytest

from blotter.plans import build, reports
from blotter.plans.layout import (
    BUILD_LOG,
    DIM_OFFENSE,
    FACT,
    KEY_CROSSWALK,
    OFFENSE_HISTORY,
    RAW,
    STAGING_VIEW,
)
from blotter.plans.migration import build_with_legacy_keys, migrate_keys
from blotter.plans.models import FACT_COLUMNS, build_fact_rows, stage
from blotter.plans.runs import Run
from blotter.queries.common import (
    read_calendar,
    read_downloads,
    read_staged,
    create_warehouse_from_raw,
)
from blotter.queries.statements import statement
from blotter.sources.calendar import make_calendar
from tests.builders import (
    parse_timestamp,
    make_df,
    make_incident,
    stopped_before_publishing,
)
from tests.comparison import assert_matches_sql, to_multiset


@pytest.fixture
def calendar(spark):
    return make_calendar(spark, date(2023, 1, 1), date(2023, 12, 31))


def raw(*incident_numbers):
    return make_df(
        "raw_incidents",
        *(
            make_incident(row_id, number)
            for row_id, number in enumerate(incident_numbers)
        ),
    )


def test_full_build_passes_checks_and_is_queryable_via_catalog(
    spark, warehouse, calendar
):
    warehouse.table(RAW).replace(raw("a", "b"))
    with stopped_before_publishing(DIM_OFFENSE):
        build.run_full_build(warehouse, calendar)
    assert [result.status for result in build.run_full_build(warehouse, calendar)] == [
        "pass"
    ] * 20

    marts_db = f"{warehouse.prefix}marts"
    report_sql = f"""
        SELECT year, offense_category, sum(incident_count)
        FROM {marts_db}.fct_incidents JOIN {marts_db}.dim_date USING (date_key) JOIN {marts_db}.dim_offense USING (offense_key)
        GROUP BY ALL
    """
    assert spark.sql(report_sql).collect() == [(2023, "theft", 2)]

    assert spark.table(f"{marts_db}.fct_incidents").columns == list(FACT_COLUMNS)

    spark.sql(f"DROP VIEW {marts_db}.fct_incidents")
    build.register_warehouse(warehouse)
    warehouse.table(RAW).replace(raw("c"))
    assert to_multiset(
        spark.table(warehouse.catalog_name(STAGING_VIEW))
    ) == to_multiset(stage(raw("c")))
    assert spark.sql(report_sql).collect() == [(2023, "theft", 2)]


def test_blocked_run_replaces_only_raw_table(warehouse, calendar):
    published_run = build.run_gated_build(
        warehouse, raw("a"), calendar, Run(parse_timestamp("2023-04-01"))
    )
    assert (published_run.status, len(published_run.checks)) == ("published", 20)
    downstream_tables = [*build.MARTS.values(), OFFENSE_HISTORY]
    folders_before = [warehouse.table(spec).folders for spec in downstream_tables]

    with patch.object(
        build, "_count_rows", side_effect=AssertionError("nothing has changed")
    ):
        blocked_run = build.run_gated_build(
            warehouse,
            raw("b", "b"),
            calendar,
            Run(parse_timestamp("2023-05-01"), full_refresh=True),
        )
    assert (blocked_run.status, len(blocked_run.checks), blocked_run.stored) == (
        "blocked",
        4,
        published_run.stored,
    )
    assert [
        warehouse.table(spec).folders for spec in downstream_tables
    ] == folders_before
    assert warehouse.read(RAW).count() == 2
    assert (
        build.run_gated_build(
            warehouse, raw("c"), calendar, Run(parse_timestamp("2023-05-01"))
        )
        is None
    )
    failed_checks_df = (
        build.read_build_log(warehouse)
        .selectExpr("inline(checks)")
        .filter("status = 'fail'")
    )
    assert failed_checks_df.select("check_name", "failures").collect() == [
        ("unique", 1)
    ]


def test_build_log_records_cutoffs_and_refused_snapshots(warehouse, calendar):
    build.run_gated_build(
        warehouse, raw("a"), calendar, Run(parse_timestamp("2023-04-01"))
    )
    ambiguous_df = make_df(
        "raw_incidents",
        make_incident(1, "a"),
        make_incident(2, "b", offense_category="fraud"),
    )
    build.run_gated_build(
        warehouse, ambiguous_df, None, Run(parse_timestamp("2023-05-01"))
    )
    log_df = build.read_build_log(warehouse).select(
        "status", "cutoff", "set_aside_rows", "snapshot_status"
    )
    assert to_multiset(log_df) == to_multiset(
        [
            ("published", None, 0, "applied"),
            ("published", parse_timestamp("2023-02-22 12:00"), 0, "refused"),
        ]
    )


def test_star_schema_reports_match_staging_reports(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    warehouse = create_warehouse_from_raw(spark, data_dir)
    staged_df = read_staged(spark, data_dir)
    build.build_star(warehouse, read_calendar(spark, data_dir))
    star_df = reports.read_stored_incidents(warehouse)
    years = range(2020, 2024)
    for report in (
        reports.hourly_totals,
        reports.unlocated_share,
        reports.description_shares,
    ):
        assert to_multiset(report(star_df)) == to_multiset(report(staged_df))
    year_range_df = reports.read_stored_incidents(warehouse, years)
    changes = [
        reports.largest_yearly_changes(df, "assault", years, 10)
        for df in (year_range_df, staged_df)
    ]
    assert to_multiset(changes[0]) == to_multiset(changes[1])

    quarter_df = reports.read_stored_incidents(warehouse, range(2023, 2024), quarter=3)
    assert {
        path.split("/")[-2]
        for path in quarter_df.inputFiles()
        if "fct_incidents" in path
    } == {f"month_key={month}" for month in (202307, 202308, 202309)}
    counts = [
        reports.count_slice(df, "theft", "5", 2023, 3).first().incidents
        for df in (quarter_df, staged_df)
    ]
    assert counts[0] == counts[1] > 0


def test_gated_builds_resume_after_interruption(spark, warehouse, awkward_tables):
    inputs = (
        *read_downloads(spark, awkward_tables),
        read_calendar(spark, awkward_tables),
    )
    for table, num_commits in ((FACT, 0), (BUILD_LOG, 1), (OFFENSE_HISTORY, 1)):
        with stopped_before_publishing(table, after=num_commits):
            build.replay_gated_builds(warehouse, *inputs)
    build.replay_gated_builds(warehouse, *inputs)
    log_df = build.read_build_log(warehouse).select(*build.LOG_SUMMARY_COLUMNS)
    assert_matches_sql(log_df, statement("warehouse_gated_builds"), awkward_tables)


def test_interrupted_migration_resumes_without_raw_rows(warehouse):
    build_with_legacy_keys(warehouse, raw("a", "b"))
    with stopped_before_publishing(DIM_OFFENSE):
        migrate_keys(warehouse, raw())
    migrate_keys(warehouse, raw())
    assert to_multiset(warehouse.read(FACT)) == to_multiset(
        build_fact_rows(stage(raw("a", "b")))
    )
    assert (
        warehouse.read(KEY_CROSSWALK)
        .filter("old_key <> new_key AND fact_rows = 2")
        .count()
        == 2
    )


def test_migration_resolves_legacy_surrogate_key_collisions(warehouse):
    rows = [
        make_incident(1, "a", ward="a|b", precinct="c"),
        make_incident(2, "b", ward="a", precinct="b|c"),
        make_incident(3, "c"),
    ]
    build_with_legacy_keys(warehouse, make_df("raw_incidents", *rows))
    with pytest.raises(ValueError, match="ambiguous"):
        migrate_keys(warehouse, make_df("raw_incidents", rows[0]))
    migrate_keys(warehouse, make_df("raw_incidents", *rows[:2]))
    assert to_multiset(warehouse.read(FACT)) == to_multiset(
        build_fact_rows(stage(make_df("raw_incidents", *rows)))
    )
