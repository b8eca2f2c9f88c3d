"""Incident linkage: count repeat incidents per address and group duplicate reports of the same event.

Addresses are heavily skewed: one, such as a records desk, can account for a large share of all incidents. These plans
therefore avoid self-joining incidents on address or sorting a hot address in a single task.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.cleaning import clean_text_sql
from blotter.functions.dates import elapsed, to_microseconds, time_bucket
from blotter.operators.components import connected_components
from blotter.operators.ordering import add_running_aggregates
from blotter.operators.skew import salted_join, split_hot_keys
from blotter.scratch import materialize
from blotter.session import run_concurrently, get_shuffle_partitions

# Placeholder values used when no report number has been issued yet.
PLACEHOLDER_NUMBERS = ("pending",)

# An address with more records than this is a hot key. Sorting this many takes about 2 MB.
_RECORDS_PER_WINDOW = 10_000
_SLOTS_PER_BLOCK = 4096
_TIME_COLUMN = "offense_datetime"


def count_repeats_at_address(staged: DataFrame, days: int) -> DataFrame:
    """Return, per record, the incident count at its address in the preceding ``days`` and the previous incident time.

    Each incident emits a +1 delta when it occurs and a -1 delta ``days`` later, so the count is the running sum just
    before the incident. For hot addresses, the sum is computed over distinct timestamps, partitioned by day and
    joined back to the records. For other addresses, it is computed directly over the records.
    """
    address_key = ["street_address"]
    address_time_key = ["street_address", _TIME_COLUMN]
    records = materialize(staged.select("row_id", *address_time_key), "records")
    records = records.filter(
        f"row_id IS NOT NULL AND street_address IS NOT NULL AND {_TIME_COLUMN} IS NOT NULL"
    )
    hot_records, cold_records = split_hot_keys(
        records, address_key, more_than=_RECORDS_PER_WINDOW
    )
    increment = f"{_TIME_COLUMN}, 1, {_TIME_COLUMN}"
    decrement = f"{_TIME_COLUMN} + INTERVAL {days} DAYS, -1, NULL"
    deltas_sql = (
        f"stack(2, {increment}, {decrement}) AS ({_TIME_COLUMN}, step, happened)"
    )
    aggs = {
        f"earlier_{days}d": ("sum", "step"),
        "previous_datetime": ("max", "happened"),
    }

    # Deduplication and the running sum share one shuffle. The row count doubles after it, so set the partition count
    # explicitly; otherwise Spark would coalesce partitions based on shuffle size alone.
    cold_records = cold_records.repartition(
        get_shuffle_partitions(staged.sparkSession), *address_key
    ).distinct()
    deltas = cold_records.selectExpr("row_id", *address_key, deltas_sql)
    cold_counts = add_running_aggregates(
        deltas, address_key, _TIME_COLUMN, aggs, by_day=False
    ).dropna(subset="happened")

    hot_records = hot_records.distinct()
    deltas = hot_records.selectExpr(*address_key, deltas_sql)
    deltas = deltas.groupBy(*address_time_key).agg(
        F.sum("step").alias("step"), F.max("happened").alias("happened")
    )
    running_totals = add_running_aggregates(
        deltas, address_key, _TIME_COLUMN, aggs
    ).dropna(subset="happened")
    hot_counts = salted_join(
        hot_records, running_totals, address_time_key, spread_by=F.col("row_id")
    )
    return cold_counts.unionByName(hot_counts).select(*records.columns, *aggs)


def find_duplicate_groups(
    staged: DataFrame,
    gap: timedelta,
    placeholders: Collection[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Group records that are transitively linked by a shared report number or burst.

    A burst is a series of records with the same address and description, each at most ``gap`` after the previous one.
    Both kinds of set are identified by their leader, the minimum ``row_id``. Only records that link different leaders
    become edges, so the graph is far smaller than the table. Records with no duplicates are excluded.
    """
    report_number = F.expr(clean_text_sql("incident_id"))
    records = staged.select(
        "row_id",
        F.when(~report_number.isin(list(placeholders)), report_number).alias("number"),
        "street_address",
        "offense_description",
        _TIME_COLUMN,
        time_bucket(_TIME_COLUMN, gap).alias("slot"),
    )
    records = materialize(records, "records")

    slot_key = ["street_address", "offense_description", "slot"]
    with_number = records.dropna(subset="number")
    with_slot = records.dropna(subset=slot_key)
    number_groups = with_number.groupBy("number").agg(
        F.min("row_id").alias("leader"), F.max("row_id").alias("last")
    )
    shared_numbers, bursts = run_concurrently(
        staged.sparkSession,
        lambda: materialize(number_groups.filter("leader < last"), "numbers"),
        lambda: materialize(_find_bursts(with_slot, gap), "bursts"),
    )
    row_id = F.col("row_id")
    by_number = salted_join(with_number, shared_numbers, ["number"], spread_by=row_id)
    by_burst = salted_join(with_slot, bursts, slot_key, spread_by=row_id)

    # A record has up to three leaders: for its report number, its burst, and that burst's segment in the next block.
    leader_cols = ["of_number", "of_burst", "of_next_part"]
    links = by_number.selectExpr("row_id", "leader", "NULL", "NULL")
    links = links.union(
        by_burst.selectExpr(
            "row_id", "NULL", "if(at_home, leader, NULL)", "if(at_home, NULL, leader)"
        )
    )
    members = (
        links.toDF("row_id", *leader_cols)
        .groupBy("row_id")
        .agg(*(F.min(name).alias(name) for name in leader_cols))
    )
    members = materialize(members, "members").withColumn("node", F.least(*leader_cols))

    edges = members.filter(F.col("node") < F.greatest(*leader_cols)).select(
        "node", F.explode(F.array(*leader_cols))
    )
    # Bursts at a hot address chain into very large groups, so salt every join on a leader or group to handle skew.
    labelled = salted_join(
        members,
        connected_components(edges.dropna().distinct()),
        ["node"],
        row_id,
        how="left",
    )
    grouped = materialize(
        labelled.select("row_id", F.coalesce("component", "node").alias("group_id")),
        "grouped",
    )
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(grouped, group_sizes, ["group_id"], spread_by=row_id).select(
        "row_id", "group_id", "group_size"
    )


def _find_bursts(records: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize records into bursts and return each non-empty time slot's ``leader``, excluding single-record bursts.

    Slots are ``gap`` wide, so all records in a slot are linked and only the boundary timestamps of consecutive slots
    need comparing. Each window partition holds one row per slot for one time block. Adjacent blocks overlap by one
    slot, so the segments of a burst that spans blocks share records and end up in the same group.
    """
    burst_key = ["street_address", "offense_description"]
    slots = records.groupBy(*burst_key, "slot").agg(
        F.min(_TIME_COLUMN).alias("begins"),
        F.max(_TIME_COLUMN).alias("ends"),
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
    )
    blocks_sql = (
        f"sequence(slot div {_SLOTS_PER_BLOCK}, (slot + 1) div {_SLOTS_PER_BLOCK})"
    )
    slots = slots.withColumn("block", F.explode(F.expr(blocks_sql)))
    block_window = Window.partitionBy(*burst_key, "block").orderBy("slot")
    exceeds_gap = elapsed(F.lag("ends").over(block_window), "begins") > to_microseconds(
        gap
    )
    sessionized = slots.withColumn("pause", exceeds_gap).withColumn(
        "burst", F.count_if("pause").over(block_window)
    )
    burst_window = Window.partitionBy(*burst_key, "block", "burst")
    id_bounds = [
        F.min("first").over(burst_window).alias("leader"),
        F.max("last").over(burst_window).alias("last"),
    ]
    bursts = sessionized.select(
        *burst_key,
        "slot",
        *id_bounds,
        F.expr(f"block = slot div {_SLOTS_PER_BLOCK} AS at_home"),
    )
    return bursts.filter("leader < last")
