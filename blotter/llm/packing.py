"""Best-fit packing: tokenize documents, split only oversized ones, and pack them into as few sequences as possible.

Spark computes a histogram of piece lengths, which is packed globally so that no capacity is wasted at partition
boundaries. The plan assigns a slot to the n-th piece of each length; Spark ranks the pieces and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.byte_bpe import ByteBpe
from blotter.llm.frames import (
    batch_from_rows,
    rank_in_groups,
    record_batch,
    text_or_empty,
    unit_hash,
    unpack_row_struct,
)
from blotter.llm.packing_plan import PackingPattern, plan_sequences
from blotter.scratch import materialize
from blotter.session import limit_arrow_batches

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "piece", "start", "length"), pa.int64()),
        "ids": pa.binary(),
    }
)
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("size", "first_rank", "end_rank", "first_sequence", "pieces", "begin"),
        pa.int64(),
    )
)
_SLICE_BYTES = 4 << 20


def tokenize_and_split(
    documents_df: DataFrame, model_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split oversized documents into pieces of ``capacity`` tokens.

    The first piece holds the remainder. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eos_id``. Rows are split independently, even if their ids are null or duplicated. Other columns are dropped.
    """
    limit_arrow_batches(documents_df.sparkSession)
    tokenizer = ByteBpe(model_file)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids_with_eos = ragged.wrap_values(
            b"", tokenizer.encode(batch["text"]), eos_id.to_bytes(4, "little")
        )
        data, offsets = ragged.flatten(ids_with_eos)
        token_counts = np.diff(offsets) // 4
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - ragged.lengths_to_offsets(piece_counts)[doc_idx]
        )
        end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        ids = ragged.to_binary_array(
            data.view("<u4"), ragged.lengths_to_offsets(length)
        )
        return record_batch(
            _PIECE_SCHEMA,
            batch["doc_id"].take(doc_idx),
            piece_idx,
            end - length,
            length,
            ids,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(split_batch, ragged.rebatch(batches, "text", _SLICE_BYTES))

    df = documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return df.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA)).withColumn(
        "piece", F.col("piece").cast("int")
    )


def pack(
    pieces_df: DataFrame,
    capacity: int = 2048,
    key_cols: Sequence[str] = ("doc_id", "piece", "ids"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Pieces of equal length are ordered by
    a hash of ``key_cols``, so the result does not depend on partitioning. Duplicate rows each get their own slot. Other
    columns are preserved unless they share an output name. An empty input returns an empty DataFrame.
    """
    wrapped_df = pieces_df.select(
        F.struct("*").alias("row"),
        F.col("length").alias("group"),
        unit_hash(*key_cols).alias("place"),
    )
    materialized_df = materialize(wrapped_df, "pieces")
    valid_length = F.when(F.col("group").between(1, capacity), F.col("group"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Small enough to broadcast: each length adds at most three patterns, each with fewer than sqrt(2 * capacity) runs.
    runs_df = pieces_df.sparkSession.createDataFrame(
        _build_run_table(plan_sequences(histogram, capacity))
    )
    ranked_df = rank_in_groups(
        materialized_df, ties=[F.col("row")[name] for name in key_cols]
    )
    packed_df = ranked_df.join(
        F.broadcast(runs_df),
        F.expr("`group` = size AND rank >= first_rank AND rank < end_rank"),
    )
    return unpack_row_struct(
        packed_df,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div pieces"),
        offset=F.expr("`begin` + (rank - first_rank) % pieces * size"),
    )


def _build_run_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table with one row per pattern run, mapping a length and rank range to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * pattern.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    num_pieces,
                    offset,
                )
            )
            offset += num_pieces * length
        first_sequence += pattern.sequences
    return pa.table(batch_from_rows(_RUN_SCHEMA, rows))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
