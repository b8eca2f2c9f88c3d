"""Tests for the physical plan properties required to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.operators.checks import count_failures
from blotter.operators.joins import null_safe_join
from blotter.operators.ordering import add_global_row_number
from blotter.plans.models import build_fact_rows
from blotter.plans.quality import staging_checks
from blotter.queries import all_queries
from blotter.queries.common import read_staged
from tests.builders import settings


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        with settings(maxMetadataStringLength=10_000):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan")[0]

    return get_physical_plan


def test_fact_is_jvm_only_projection_without_shuffle(spark, awkward_tables, plan_of):
    plan = plan_of(build_fact_rows(read_staged(spark, awkward_tables)))
    assert "Exchange" not in plan and "Python" not in plan and "notes" not in plan


def test_main_report_prunes_columns_pushes_down_year_filter_and_parses_once(
    spark, awkward_tables, plan_of
):
    plan = plan_of(all_queries()["incidents_by_year_category"](spark, awkward_tables))
    assert "ReadSchema: struct<offense_date:string,offense_category:string>" in plan
    assert (
        "GreaterThanOrEqual(offense_date,2022)" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert plan.count("Exchange") == plan.count("RLIKE") == 1


def test_staging_checks_share_one_scan(spark, awkward_tables, plan_of):
    plan = plan_of(
        count_failures(
            staging_checks(), {"staging": read_staged(spark, awkward_tables)}
        )
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "category_drilldown",
        "offense_mapping_conflicts",
        "precinct_daily_series",
        "top_addresses_per_precinct",
    ],
)
def test_reports_reusing_counts_scan_once_without_forcing_broadcast(
    spark, awkward_tables, plan_of, name
):
    with settings(autoBroadcastJoinThreshold=-1):
        report_df = all_queries()[name](spark, awkward_tables)
        report_df.collect()
    plan = plan_of(report_df)
    assert (
        plan.count("FileScan") == 1
        and "Broadcast" not in plan
        and "Cartesian" not in plan
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_null_safe_join_to_large_aggregate_uses_aqe_skew_join(spark, plan_of, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "md5(string(id))"
    )
    with settings(
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=32,
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
    ):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], how).agg(
            F.max(F.hash("*"))
        )
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_global_row_number_distributes_tied_rows_across_tasks(spark):
    numbered_df = add_global_row_number(
        spark.range(8_000).selectExpr("'same' AS value"), [F.asc("value")], "position"
    )
    assert len(numbered_df.inputFiles()) >= min(
        8, spark.sparkContext.defaultParallelism
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(
        range(1, 8_001)
    )


def test_staging_has_no_shuffle_at_any_scale(spark, test_data, plan_of):
    for scale in ("sf0.001", "sf0.1"):
        assert "Exchange" not in plan_of(
            all_queries()["stage_incidents"](spark, str(test_data / scale))
        )


def test_not_null_check_explodes_only_failing_rows(spark, awkward_tables, plan_of):
    plan = plan_of(all_queries()["check_not_null"](spark, awkward_tables))
    assert (
        plan.index("Generate")
        < plan.index("Filter (isnull(incident_number")
        < plan.index("FileScan")
    )


def test_uniqueness_check_shuffles_all_ids_once(spark, awkward_tables, plan_of):
    plan = plan_of(all_queries()["check_unique"](spark, awkward_tables))
    above_join, below_join = plan.split("BroadcastHashJoin")
    assert (
        "FileScan" not in above_join
        and below_join.count("Exchange hashpartitioning(incident_id") == 1
    )


def test_records_at_non_skewed_addresses_are_shuffled_once(
    spark, awkward_tables, plan_of
):
    repeats_df = all_queries()["repeat_address_incidents"](spark, awkward_tables)
    repeats_df.collect()
    plan = plan_of(repeats_df)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_unpivot_shuffles_full_rows_only_for_candidate_duplicate_ids(
    spark, awkward_tables, plan_of
):
    report_df = all_queries()["incident_attributes_long"](spark, awkward_tables)
    report_df.collect()
    plan = plan_of(report_df)
    unique_branch, dedup_branch = re.split(
        r"Exchange hashpartitioning\(.*street_address", plan
    )
    assert "LeftAnti" in unique_branch and "LeftSemi" in dedup_branch
    assert plan.count("ReadSchema: struct<row_id:bigint>") == 1
