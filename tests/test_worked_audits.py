"""Tests for audit and history queries on small inputs with hand-computed results. All incidents are synthetic."""

from datetime import date

from tests.builders import parse_timestamp, make_change
from tests.comparison import to_multiset
from tests.worked import make_calendar_row, incidents, runs

# The third run falls exactly on the restatement's as-of timestamp. The fourth run is rejected.
RUNS = runs(
    run_9="2023-04-01",
    run_2="2023-05-01",
    run_5="2023-06-15",
    run_1="2023-07-01",
    run_3="2023-08-01",
)
CLASSIFICATIONS = incidents(
    "run_id offense_description offense_category",
    *[
        (9, "moved", "a"),
        (9, "back", "a"),
        (9, "gone", "a"),
        (9, "blank", None),
        (9, None, "a"),
    ],
    *[(5, "moved", "b"), (5, "back", None), (5, "blank", " ")],
    *[(1, "moved", "x"), (1, "moved", None), (1, "gone", "x")],
    *[(3, "Moved", "B"), (3, "back", "a"), (3, "new", "c")],
)

VERSIONS = [
    make_change(1, 1, "a", "2026-01-10", case_status="superseded in its delivery"),
    make_change(3, 1, "a", "2026-01-20", case_status=" Open"),
    make_change(2, 1, "a", "2026-01-20", case_status="lost the tie"),
    make_change(4, 2, "a", "2026-01-20", case_status="resent"),
    make_change(5, 3, "a", "2026-01-15", case_status="late"),
    make_change(6, 4, "a", "2026-04-01", case_status="open"),
    make_change(7, 4, "A", "2026-04-01", case_status=""),
    make_change(8, 4, None, "2026-04-01"),
]


def make_version_row(incident_number, status, valid_from, valid_to=None):
    return (
        incident_number,
        parse_timestamp("2023-03-01 12:00"),
        "theft",
        "1 elm st",
        status,
        parse_timestamp(valid_from),
        valid_to and parse_timestamp(valid_to),
    )


def test_lookback_coverage_includes_window_boundary(answer):
    publish_times = [
        "2023-03-01 12:00",
        "2023-03-02 12:00",
        "2023-03-02 12:00:01",
        "2024-01-01",
        "2023-03-01 11:59",
    ]
    rows = incidents(
        "offense_date published_at",
        *(("2023-03-01 12:00", parse_timestamp(ts)) for ts in publish_times),
        (None, parse_timestamp("2024-01-01")),
    )
    expected = [(1, 2, 2, 0.5), *((days, 3, 1, 0.75) for days in (3, 7, 14, 30, 90))]
    assert answer("lookback_coverage", raw_incidents=rows + rows[:1]) == to_multiset(
        expected
    )
    assert answer("lookback_coverage") == to_multiset(
        (days, 0, 0, None) for days in (1, 3, 7, 14, 30, 90)
    )


def test_column_profile_compares_raw_and_typed_values(answer):
    rows = incidents(
        "incident_number offense_date latitude ward precinct",
        ("a", "2023-01-05", "1.50", "😀😀", None),
        ("A", "2023/1/5 00:00", "1.5", "", None),
        ("", "never", "0", None, None),
    )
    constant_column_lengths = {
        "offense_description": 11,
        "offense_category": 5,
        "longitude": 6,
        "street_address": 8,
        "council_district": 1,
    }
    assert answer(
        "staging_column_profile", raw_incidents=rows + rows[2:]
    ) == to_multiset(
        [
            ("incident_number", 0, 0, 3, 3, 1),
            ("offense_date", 0, 2, 3, 1, 14),
            ("latitude", 0, 2, 3, 1, 4),
            ("ward", 2, 3, 2, 1, 2),
            ("precinct", 4, 4, 0, 0, None),
            *(
                (column, 0, 0, 1, 1, length)
                for column, length in constant_column_lengths.items()
            ),
        ]
    )


def test_counts_reconcile_except_for_duplicate_ids_and_dates_outside_calendar(answer):
    rows = incidents(
        "incident_number offense_date",
        ("a", "2023-01-01"),
        ("A", "2023-01-01"),
        (None, "2202-01-01"),
    )
    actual = answer(
        "reconcile_counts",
        raw_incidents=rows + rows[:1],
        calendar_lines=[make_calendar_row("2023-01-01")] * 2,
    )
    matching_counts = [
        (stage, 4, 0, True) for stage in ("raw", "staging", "fact", "reloaded")
    ]
    assert actual == to_multiset(
        [
            *matching_counts,
            ("distinct_ids", 2, -2, False),
            ("in_calendar", 3, -1, False),
        ]
    )


def test_custom_rules_allow_boundary_values_and_nulls(answer):
    rows = incidents(
        "latitude longitude offense_date",
        ("90.01", "0", "2023-03-02 00:00:01"),
        ("-90", "180", "2023-03-02"),
        (None, "n/a", None),
        ("1", "-180.5", "2023-03-01"),
    )
    violated_rules = [
        ("half_coordinates", "warn"),
        ("coordinates_out_of_range", "error"),
        ("published_before_offense", "error"),
    ]
    expected = [(0, "n0", *rule) for rule in violated_rules] * 2 + [
        (3, "n3", *violated_rules[1])
    ]
    assert answer("check_custom_rules", raw_incidents=rows + rows[:1]) == to_multiset(
        expected
    )


def test_change_capture_skips_empty_runs_and_formatting_only_changes(answer):
    rows = incidents(
        "run_id row_id incident_number ward",
        *[(9, 1, "same", "W"), (9, 2, "old", None), (9, 3, "away", "1")],
        *[(5, 1, "same", " w"), (5, 2, "new", None), (5, 2, "new", None)],
        *[(1, 1, "same", None), (1, 2, "new", ""), (1, 3, "away", "1")],
    )
    expected = [
        (5, 2, "updated", "new"),
        (5, 3, "deleted", "away"),
        (1, 1, "updated", "same"),
        (1, 3, "inserted", "away"),
    ]
    assert answer(
        "extract_change_capture", incident_extracts=rows, extract_runs=RUNS
    ) == to_multiset(expected)


def test_current_classification_retains_offenses_removed_from_feed(answer):
    assert answer(
        "offense_history_current", incident_extracts=CLASSIFICATIONS, extract_runs=RUNS
    ) == to_multiset(
        [
            ("moved", "b", parse_timestamp("2023-06-15"), 2),
            ("back", "a", parse_timestamp("2023-08-01"), 3),
            ("gone", "a", parse_timestamp("2023-04-01"), 1),
            ("blank", None, parse_timestamp("2023-04-01"), 1),
            ("new", "c", parse_timestamp("2023-08-01"), 1),
        ]
    )


def test_restatement_uses_version_starting_at_as_of_timestamp(answer):
    offenses = [
        (description, "2020-01-01")
        for description in ("moved", "MOVED", "gone", "back", "blank", "new", None)
    ]
    rows = incidents(
        "offense_description offense_date",
        *offenses,
        ("back", "2202-01-01"),
        ("back", None),
    )
    actual = answer(
        "restated_category_counts",
        raw_incidents=rows,
        incident_extracts=CLASSIFICATIONS,
        extract_runs=RUNS,
    )
    unchanged = [
        (2020, "b", "b", 2, False),
        (2020, "a", "a", 1, False),
        (2020, None, None, 1, False),
    ]
    assert actual == to_multiset(
        [*unchanged, (2020, None, "a", 1, True), (2202, None, "a", 1, True)]
    )


def test_null_category_counts_as_conflict_and_ranks_last_in_ties(answer):
    rows = incidents(
        "offense_description offense_category",
        *[
            ("tied", None),
            ("tied", "b"),
            ("tied", "a"),
            ("mostly null", None),
            ("mostly null", ""),
            ("mostly null", "a"),
        ],
        *[("clear", "a"), ("Clear", " A"), (None, "a"), (None, "b")],
    )
    expected = [
        ("tied", "a", 1, True),
        ("tied", "b", 1, False),
        ("tied", None, 1, False),
    ]
    expected += [("mostly null", None, 2, True), ("mostly null", "a", 1, False)]
    assert answer("offense_mapping_conflicts", raw_incidents=rows) == to_multiset(
        expected
    )


def test_batch_history_applies_only_strictly_newer_versions(answer):
    expected = [
        make_version_row("a", "open", "2026-01-20", "2026-04-01"),
        make_version_row("a", "open", "2026-04-01"),
    ]
    actual = answer("incident_history_by_timestamp", incident_changes=VERSIONS * 2)
    assert actual == to_multiset([*expected, make_version_row("A", None, "2026-04-01")])


def test_streaming_history_orders_late_versions_by_event_time(answer):
    assert answer(
        "stream_incident_history", incident_changes=VERSIONS * 2
    ) == to_multiset(
        [
            make_version_row(
                "a", "superseded in its delivery", "2026-01-10", "2026-01-15"
            ),
            make_version_row("a", "late", "2026-01-15", "2026-01-20"),
            make_version_row("a", "resent", "2026-01-20", "2026-04-01"),
            make_version_row("a", "open", "2026-04-01"),
            make_version_row("A", None, "2026-04-01"),
        ]
    )


def test_quality_monitor_warns_on_lag_over_seven_days_and_fails_on_invalid_rows(answer):
    events = [
        (8, "a", "2026-01-01"),
        (8, "a", "2026-01-08 23:59"),
        (9, "a", "2026-01-01 23:59:59"),
        *[(10, None, "2020-01-01")] * 2,
        (11, "a", "2026-01-12"),
        (12, "", "unknown"),
    ]
    changes = [
        make_change(1, 1, incident_number, f"2026-01-{day:02d}", offense_date=ts)
        for day, incident_number, ts in events
    ]
    daily_metrics = [
        (2, 0, 0, 0, 0, "pass"),
        (1, 0, 0, 0, 1, "warn"),
        (2, 2, 0, 0, 2, "fail"),
        (1, 0, 0, 1, 0, "fail"),
        (1, 0, 1, 0, 0, "fail"),
    ]
    expected = [
        (date(2026, 1, day), *metrics) for day, metrics in enumerate(daily_metrics, 8)
    ]
    assert answer("stream_quality_monitor", incident_changes=changes) == to_multiset(
        expected
    )


LOADS = incidents(
    "run_id row_id incident_number offense_date offense_category ward",
    (9, 1, "a", "2023-03-20", "x", "outranked"),
    *[(9, 2, "a", "2023-03-20", "x", "1")] * 2,
    (9, 3, "b", None, "x", None),
    (9, 4, None, "2023-03-30", "x", "set aside"),
    (5, 2, "a", "2023-03-13", "y", "2"),
    (5, 5, "c", "2023-03-12 23:59", "y", "behind the cutoff"),
    (1, 6, "d", "2023-06-01", "y", " 2"),
    (1, 7, None, "2023-06-01", "z", "set aside"),
)


def test_load_audit_accounts_for_every_row(answer):
    assert answer(
        "load_run_audit", incident_extracts=LOADS, extract_runs=RUNS
    ) == to_multiset(
        [
            (9, None, 5, 0, 1, 2, 2, 0, 2, "applied", 1, 0),
            (2, None, 0, 0, 0, 0, 0, 0, 2, "empty", 0, 0),
            (5, parse_timestamp("2023-03-13"), 2, 1, 0, 0, 0, 1, 2, "applied", 1, 1),
            (1, parse_timestamp("2023-03-06"), 2, 0, 1, 0, 1, 0, 3, "refused", 0, 0),
            (3, None, 0, 0, 0, 0, 0, 0, 3, "empty", 0, 0),
        ]
    )


def test_incremental_dimensions_use_deduplicated_rows_and_retain_unused_members(answer):
    actual = answer(
        "star_incremental_dimensions", incident_extracts=LOADS, extract_runs=RUNS
    )
    locations = [
        ("location", ward, "p2", "3", *usage)
        for ward, *usage in [("1", 9, 0), (None, 9, 1), ("2", 5, 2)]
    ]
    offenses = [
        ("offense", category, "shoplifting", None, *usage)
        for category, *usage in [("x", 9, 1), ("y", 5, 2)]
    ]
    assert to_multiset(
        (dimension, *rest) for dimension, _, *rest in actual.elements()
    ) == to_multiset(locations + offenses)
