"""Tests for distributed row numbering, running aggregates and connected components against brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from blotter.operators import components
from blotter.operators.ordering import add_global_row_number, add_running_aggregates
from blotter.plans import linkage
from blotter.plans.linkage import find_duplicate_groups, count_repeats_at_address
from blotter.plans.models import stage
from tests.builders import parse_timestamp, make_df, make_incident, settings
from tests.comparison import to_multiset


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(adaptive_coalescePartitions_enabled=False):
        yield


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 500, nullif(id * 37 % 1000, 1)) AS value"
    )
    numbered_rows = sorted(
        add_global_row_number(df, [F.desc_nulls_last("value")], "position").collect()
    )
    values = sorted(
        (row.value for row in df.collect()),
        key=lambda value: (value is None, -(value or 0)),
    )
    assert numbered_rows == list(enumerate(values, 1))


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_aggregates_accumulate_across_days(newest_first):
    rng = random.Random(1)
    times = [
        parse_timestamp("1969-12-28") + timedelta(hours=5 * step) for step in range(60)
    ]
    rows = [
        (key, time, rng.choice([None, *range(-9, 9)]))
        for key in "ab"
        for time in rng.sample(times, 25)
    ]
    expected = []
    for key, time, value in rows:
        preceding = [
            v
            for k, t, v in rows
            if k == key and v is not None and (t > time if newest_first else t < time)
        ]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    aggregates = {
        func_name: (func_name, "value") for func_name in ("sum", "min", "max")
    }
    df = make_df("key string, time timestamp_ntz, value int", *rows)
    assert to_multiset(
        add_running_aggregates(df, ["key"], "time", aggregates, newest_first)
    ) == to_multiset(expected)


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_aggregates_exclude_tied_timestamps_without_day_partitioning(
    newest_first,
):
    # The session time zone skips 02:00-03:00 on this date (DST gap).
    times_of_day = ["01:59:59.999999", "02:00", "02:30", "03:00", "03:00:00.000001"]
    times = [parse_timestamp(f"2023-03-12 {time}") for time in times_of_day] * 2
    rows = [
        (key, time, value or None) for key in "ab" for value, time in enumerate(times)
    ]
    expected = []
    for key, time, value in rows:
        preceding = [
            v
            for k, t, v in rows
            if k == key and v is not None and (t > time if newest_first else t < time)
        ]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    aggregates = {
        func_name: (func_name, "value") for func_name in ("sum", "min", "max")
    }
    df = make_df("key string, time timestamp_ntz, value int", *rows)
    assert to_multiset(
        add_running_aggregates(
            df, ["key"], "time", aggregates, newest_first, by_day=False
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "busy_above", [0, 100, 10_000], ids=["all busy", "one busy", "none busy"]
)
def test_repeat_counts_are_independent_of_hot_key_threshold(busy_above, monkeypatch):
    monkeypatch.setattr(linkage, "_RECORDS_PER_WINDOW", busy_above)
    rng = random.Random(3)
    times = [
        parse_timestamp("1969-11-02") + timedelta(days=10 * step, microseconds=micros)
        for step in range(12)
        for micros in (0, 1)
    ]
    ids = [None, *range(40)]
    addresses = [None, "a", "b", "c", *["desk"] * 4]
    rows = [
        (rng.choice(ids), rng.choice(addresses), rng.choice([None, *times]))
        for _ in range(300)
    ]
    valid_rows = {row for row in rows if None not in row}
    expected = []
    for row_id, address, time in valid_rows:
        prior_times = [t for _, a, t in valid_rows if a == address and t < time]
        recent_count = sum(time - t <= timedelta(days=30) for t in prior_times)
        expected.append(
            (row_id, address, time, recent_count, max(prior_times, default=None))
        )
    schema = "row_id bigint, street_address string, offense_datetime timestamp_ntz"
    assert to_multiset(
        count_repeats_at_address(make_df(schema, *rows, *rows[:50]), days=30)
    ) == to_multiset(expected)
    assert not to_multiset(count_repeats_at_address(make_df(schema), days=30))


def test_reports_within_max_gap_form_one_group_regardless_of_total_duration():
    times = [
        parse_timestamp("2023-01-01")
        + timedelta(minutes=15 * step, microseconds=step >= 9000)
        for step in range(9002)
    ]
    raw_df = make_df(
        "raw_incidents",
        *(
            make_incident(-step, None, time.isoformat())
            for step, time in enumerate(times)
        ),
    )
    groups_df = find_duplicate_groups(stage(raw_df, ["row_id"]), timedelta(minutes=15))
    assert to_multiset(groups_df.drop("row_id")) == {(-8999, 9000): 9000, (-9001, 2): 2}


def flood_fill_components(edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def make_test_graphs():
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(-300, 300), 600)
    return {
        "none": [],
        "chain": [(node, node + 1) for node in range(1000)],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "hub with the greatest number": [(node, 999) for node in range(300)] * 2,
        "sparse": [(rng.randrange(500), rng.randrange(500)) for _ in range(350)]
        + [(700, 700)],
    }


@pytest.mark.parametrize("shape", make_test_graphs())
@pytest.mark.parametrize("links_per_task", [100, 10**6])
def test_connected_components_match_flood_fill(shape, links_per_task, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_CHUNK", links_per_task)
    edges = make_test_graphs()[shape]
    assert to_multiset(
        components.connected_components(make_df("a bigint, b bigint", *edges))
    ) == to_multiset(flood_fill_components(edges).items())


def test_connected_components_with_string_ids_and_one_edge_per_chunk(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_CHUNK", 1)
    edges = [("a", "z"), ("b", "z"), ("b", "é"), ("x", "y"), ("y", "w"), ("w", "x")]
    with settings(execution_arrow_maxRecordsPerBatch=1):
        assert to_multiset(
            components.connected_components(make_df("a string, b string", *edges))
        ) == to_multiset(flood_fill_components(edges).items())
