"""Sharding by proportional stratified interleaving, using only DataFrame functions.

Rows are ranked within each source by a seeded hash. Dividing the rank by the source's row count spreads every source
evenly from 0 to 1. All rows are then sorted by that fractional rank and split into equal ranges, so each shard, and
each contiguous range within a shard, has the same source distribution as the full dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import rank_in_groups, unit_hash, unpack_row_struct
from blotter.scratch import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard). Shard row counts differ by at most one.

    The result depends on ``seed``, ``source_col`` and the ``identity`` columns, not on partitioning. Null is treated as
    a separate source, and identity columns may be null. Duplicate rows each get a slot. With fewer rows than shards,
    some shards are empty. Existing ``shard`` and ``slot`` columns are replaced; all others pass through two shuffles.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tiebreakers = [F.col("row")[name] for name in (source_col, *identity)]
    shuffled = df.select(
        F.struct("*").alias("row"),
        F.struct(source_col).alias("group"),
        unit_hash(F.lit(seed), *identity).alias("place"),
    )
    ranked_by_source = rank_in_groups(materialize(shuffled, "shuffled"), tiebreakers)

    # Give each source its own offset; otherwise all single-row sources would land in the middle shard.
    fractional_rank = (F.col("rank") + unit_hash(F.lit(seed), "group")) / F.col(
        "group_rows"
    )
    normalised = ranked_by_source.select(
        "row", F.lit(0).alias("group"), fractional_rank.alias("place")
    )
    interleaved = rank_in_groups(materialize(normalised, "interleaved"), tiebreakers)

    sharded = interleaved.withColumn(
        "shard", F.expr(f"rank * {num_shards:d} div group_rows")
    )
    first_rank = F.expr(f"(shard * group_rows + {num_shards - 1:d}) div {num_shards:d}")
    return unpack_row_struct(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("rank") - first_rank
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write one Parquet file of consecutive slots per ``output_dir/shard=N/part=M``. ``output_dir`` must not exist."""
    partitioned = sharded.withColumn(
        "part", F.expr(f"slot div {rows_per_file:d}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
