import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import packing
from blotter.llm.byte_bpe import ByteBpe
from blotter.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_sequences,
)
from blotter.llm.queries import packed_pieces, read_table
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def library_ids(byte_model):
    tokenizer = Tokenizer.from_file(byte_model)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(byte_model):
    return ByteBpe(byte_model)


def expand_patterns(patterns):
    pattern_lengths = (
        [length for length, count in pattern.runs for _ in range(count)]
        for pattern in patterns
    )
    return [
        lengths
        for lengths, pattern in zip(pattern_lengths, patterns)
        for _ in range(pattern.sequences)
    ]


@cache
def fewest_sequences(lengths: tuple, capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    length, loads = lengths[0], (*loads, 0)
    candidates = {
        (*loads[:n], loads[n] + length, *loads[n + 1 : -1])
        for n in range(len(loads))
        if loads[n] + length <= capacity
    }
    return min(
        fewest_sequences(lengths[1:], capacity, tuple(sorted(candidate)))
        for candidate in candidates
    )


def split_into_chunks(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (index, start := max(0, end - capacity), ids[start:end])
        for index, end in enumerate(ends)
    ]


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \n\t\xa0\x85'sé×1!a.,")
        | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=8,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, library_ids, texts
):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        library_ids(text) for text in texts
    ]


def test_tokenizer_matches_reference_for_all_tokens_and_repetitions(
    tokenizer, byte_model
):
    reference = Tokenizer.from_file(byte_model)
    decoded_tokens = [
        reference.decode([token_id]) for token_id in range(reference.get_vocab_size())
    ]
    texts = [
        *(f"{token}{token.strip()}\n{token}" for token in decoded_tokens),
        *(f" a{chr(codepoint)}b" for codepoint in range(0x500)),
    ]
    expected = [
        np.array(encoding.ids, "<u4").tobytes()
        for encoding in reference.encode_batch_fast(texts)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(6, 16), max_size=10)
)
def test_reduction_preserves_optimality(lengths):
    fixed, remaining = fix_dominant_sets(Counter(lengths), 30)
    fixed, remaining = expand_patterns(fixed), tuple(Counter(remaining).elements())
    assert sorted(
        [*remaining, *(length for sequence in fixed for length in sequence)]
    ) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in fixed)
    assert len(fixed) + fewest_sequences(remaining[::-1], 30) == fewest_sequences(
        tuple(sorted(lengths)[::-1]), 30
    )


def test_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = fix_dominant_sets({99: 2, 70: 5, 30: 6, 45: 1, 25: 1}, 100)
    assert fixed[:2] == [
        PackingPattern(((99, 1),), 2),
        PackingPattern(((70, 1), (30, 1)), 5),
    ]
    assert (expand_patterns(fixed[2:]), remaining) == ([[45, 30, 25]], {})


@given(st.lists(st.integers(1, 40), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= 40]:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 40)))
    ) == sorted(loads)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}
    patterns = plan_sequences(histogram, 2048)
    assert len(patterns) <= 3 * 2048
    num_packed = sum(
        count * pattern.sequences for pattern in patterns for _, count in pattern.runs
    )
    assert num_packed == sum(histogram.values())


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(
    spark, byte_model, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, EDGE_CASE_TEXTS[7]),
        (7, "same id"),
        (None, generate_text(random.Random(3), 20_000)),
    ]
    chunks_df = packing.tokenize_and_split(
        make_documents_df(*rows).withColumn("length", F.lit("x")),
        byte_model,
        capacity=64,
    )
    colliding_columns = dict.fromkeys(
        ("row", "group", "place", "rank", "size", "Offset"), F.lit("mine")
    )
    packed_df = packing.pack(chunks_df.withColumns(colliding_columns), capacity=64)
    packed_rows = packed_df.collect()
    assert_contiguous_packing(packed_rows, 64)
    assert {
        (row.row, row.group, row.place, row.rank, row.size) for row in packed_rows
    } == {("mine",) * 5}

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_rows
    ]
    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_into_chunks([*library_ids(text), 0], 64)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_packing_does_not_depend_on_partitioning(spark):
    chunks_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 1, pmod(hash(id), 100) + 1) AS length"
    )
    single_partition_rows, multi_partition_rows = (
        packing.pack(chunks_df.repartition(num_partitions), 100, ["doc_id"]).collect()
        for num_partitions in (1, 5)
    )
    assert to_multiset(single_partition_rows) == to_multiset(
        multi_partition_rows
    ) and assert_contiguous_packing(single_partition_rows, 100)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        packing.pack(
            make_df("doc_id bigint, length bigint", (1, 5), (2, length)), 10, ["doc_id"]
        )


def test_handles_empty_input(spark, byte_model):
    assert not packing.assemble_sequences(
        packing.pack(packing.tokenize_and_split(make_documents_df(), byte_model))
    ).collect()


def test_packing_is_near_optimal_on_sample_data(spark, samples, library_ids):
    packed_rows = packed_pieces(spark, samples).collect()
    expected = [
        (row.doc_id, index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row in read_table(spark, samples, "documents").collect()
        for index, start, ids in split_into_chunks([*library_ids(row.text), 0], 2048)
    ]
    assert to_multiset([row[:5] for row in packed_rows]) == to_multiset(expected)
    assert (
        assert_contiguous_packing(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
