"""Tests for data skew: a hot key with a third of all rows must span tasks, with broadcast joins and AQE disabled."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from blotter.operators import components, merge, skew, voting
from blotter.operators.joins import bloom_filter_by_keys
from blotter.operators.skew import salted_join, split_hot_keys
from blotter.plans import deliveries, linkage
from blotter.plans.layout import FACT
from blotter.plans.models import stage
from tests.builders import make_change, make_df, make_incident, settings
from tests.comparison import to_multiset

ROW_COUNT = 18_000


@pytest.fixture(autouse=True)
def plain_planning(spark):
    with settings(autoBroadcastJoinThreshold=-1, adaptive_enabled=False):
        yield


@pytest.fixture
def watch(monkeypatch):
    """Patch salted_join in the given modules to record each join's maximum row count per key and partition."""

    def patch_modules(*modules):
        max_key_counts = []

        def salted_join_spy(df, lookup_df, key, spread_by, how="inner"):
            joined_df = salted_join(
                df.select(*key, spread_by.alias("by")),
                lookup_df.select(*key),
                key,
                F.col("by"),
                "left",
            )
            task_counts_df = (
                joined_df.withColumn("task", F.spark_partition_id())
                .groupBy("task", *key)
                .count()
            )
            max_key_counts.append(task_counts_df.agg(F.max("count")).first()[0] or 0)
            return salted_join(df, lookup_df, key, spread_by, how)

        for module in modules:
            monkeypatch.setattr(module, "salted_join", salted_join_spy)
        return max_key_counts

    return patch_modules


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS a", "id % 2 AS b"
    )
    lookup_df = make_df(
        "a bigint, b bigint, value int",
        (0, 0, 1),
        (0, 0, 2),
        (4, 0, 3),
        (None, 1, 4),
        (-1, 1, 5),
    )
    assert to_multiset(
        salted_join(df, lookup_df, ["a", "b"], F.col("id"), how)
    ) == to_multiset(df.join(lookup_df, ["a", "b"], how))


def test_split_hot_keys_isolates_only_top_n_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "_HOT_KEYS", 3)
    counts = {("a",): 6, (None,): 5, ("b",): 4, ("c",): 4, ("d",): 1}
    df = make_df(
        "key string", *(row for row, count in counts.items() for _ in range(count))
    )
    hot_df, remaining_df = split_hot_keys(df, ["key"], more_than=1)
    assert (to_multiset(hot_df), to_multiset(remaining_df)) == (
        {("a",): 6, ("b",): 4},
        {(None,): 5, ("c",): 4, ("d",): 1},
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id for row in bloom_filter_by_keys(spark.range(100_000), keys_df).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 10)) and len(candidate_ids) < 10_100


def test_delete_insert_salts_duplicate_rows_with_null_or_placeholder_ids(
    warehouse, watch
):
    incident_numbers = [(None, "PENDING", f"n{n}")[n % 3] for n in range(ROW_COUNT)]
    deliveries.start_unkeyed_fact(
        warehouse,
        make_df(
            "raw_incidents", *(make_incident(0, number) for number in incident_numbers)
        ),
    )
    max_key_counts = watch(merge, deliveries)
    changes_df = make_df(
        "incident_changes",
        *(make_change(0, 1, number, "2026-01-01") for number in incident_numbers),
    )
    deliveries.delete_insert_deliveries(warehouse, changes_df)
    assert warehouse.read(FACT).count() == ROW_COUNT + ROW_COUNT // 3
    assert len(max_key_counts) == 3 and max(max_key_counts) < ROW_COUNT / 6


def test_repeat_counts_join_only_hot_address_and_salt_its_tied_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "_RECORDS_PER_WINDOW", ROW_COUNT // 6)
    staged_df = spark.range(ROW_COUNT).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'desk', string(id % 500)) AS street_address",
        "timestamp_ntz'2023-03-01' AS offense_datetime",
    )
    with patch.object(linkage, "salted_join", wraps=salted_join) as join_spy:
        repeats_df = linkage.count_repeats_at_address(staged_df, days=30)
    assert to_multiset(join_spy.call_args.args[0].select("street_address")) == {
        ("desk",): ROW_COUNT // 3
    }
    task_counts = to_multiset(
        repeats_df.select(F.spark_partition_id(), "street_address")
    )
    assert (
        task_counts.total() == ROW_COUNT and max(task_counts.values()) < ROW_COUNT / 6
    )


def test_large_duplicate_group_is_distributed_across_tasks(spark, watch):
    max_key_counts = watch(linkage, components)
    rows = (
        make_incident(
            n, f"n{n // 2}", street_address="desk" if n < ROW_COUNT // 3 else None
        )
        for n in range(ROW_COUNT)
    )
    groups_df = linkage.find_duplicate_groups(
        stage(make_df("raw_incidents", *rows), ["row_id"]), timedelta(minutes=15)
    )
    assert groups_df.agg(F.max("group_size")).first()[0] == ROW_COUNT // 3
    assert len(max_key_counts) >= 4 and max(max_key_counts) < ROW_COUNT / 6


def test_hot_feature_is_salted_and_default_label_needs_no_join(spark, watch):
    max_key_counts = watch(voting)
    features = F.split("text", " ")
    weights = voting.fit_feature_weights(
        make_df("text string, kind string", ("rare", "x"), *[("a", "y")] * 2),
        ["text"],
        features,
        "kind",
    )
    predictions_df = voting.predict_labels(
        spark.range(ROW_COUNT).selectExpr("concat('common ', id) AS text"),
        weights,
        ["text"],
        features,
        "kind",
    )
    assert predictions_df.groupBy("kind").count().collect() == [("y", ROW_COUNT)]
    assert len(max_key_counts) == 1 and max(max_key_counts) < ROW_COUNT / 2
