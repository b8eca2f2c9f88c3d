import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import jaccard_join
from blotter.llm.jaccard_join import jaccard_components, prefix_signatures
from blotter.llm.queries import read_table, similar_documents
from tests.builders import settings as spark_settings
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    make_numbered_documents,
    generate_text,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def brute_force_components(rows, width, threshold_percent, count_links=False):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                b" ".join(words[n : n + width])
                for n in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and right
        and 100 * (overlap := len(left & right))
        >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(chain.from_iterable(edges))
    link_counts = (
        [[degrees[index] for index in range(len(rows))]] if count_links else []
    )
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            find_connected_components(ids, edges),
            *link_counts,
        )
    )


@settings(max_examples=500, deadline=None)
@given(
    st.integers(),
    st.integers(1, 200),
    st.integers(0, 12),
    st.integers(0, 12),
    st.integers(0, 100),
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    seed, overlap, num_left_only, num_right_only, class_scale
):
    rng = random.Random(seed)
    tokens = rng.sample(range(10_000), overlap + num_left_only + num_right_only)
    threshold = Fraction(overlap, len(tokens))
    class_starts = np.array([class_scale * 20, class_scale * 50], np.uint64)
    left, right = (
        prefix_signatures(
            np.array(sorted(subset), np.uint64), len(subset), threshold, class_starts
        )
        for subset in (
            tokens[: overlap + num_left_only],
            tokens[:overlap] + tokens[overlap + num_left_only :],
        )
    )
    assert any(
        min(left[signature], right[signature]) >= overlap
        for signature in left.keys() & right.keys()
    )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    left, right = (
        np.array([5, *range(start, start + 99)], np.uint64) ** 3
        for start in (1_000, 2_000)
    )
    for class_start, is_candidate in ((10**15, True), (0, False)):
        signatures = [
            prefix_signatures(
                tokens, 100, Fraction(9, 10), np.array([class_start], np.uint64)
            )
            for tokens in (left, right)
        ]
        assert bool(signatures[0].keys() & signatures[1].keys()) == is_candidate


def test_threshold_is_inclusive_and_components_merge_transitively(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = [
        make_text(0, 12),
        make_text(0, 11),
        make_text(0, 13),
        make_text(20, 30),
        make_text(20, 31),
        "A\tb",
        "a B\n",
        "É",
        "é",
        "",
        " ",
    ]
    expected = [
        (0, 10, 0),
        (1, 9, 0),
        (2, 11, 0),
        (3, 8, 3),
        (4, 9, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
    ]
    assert to_multiset(
        jaccard_components(make_numbered_documents(texts), 3, 0.9).select(
            RESULT_COLUMNS
        )
    ) == to_multiset([*expected, (9, 0, 9), (10, 0, 10)])


@pytest.mark.parametrize(
    "width, percent, frequencies",
    [(3, 90, (32, 1024)), (5, 80, (2, 4)), (1, 60, (3, 20, 50))],
)
def test_join_matches_brute_force(spark, width, percent, frequencies):
    rng = random.Random(width)
    boilerplate = generate_text(rng, 60)
    originals = [
        generate_text(rng, num_words)
        for num_words in (12, 20, 33, 64, 70, 130, 400)
        for _ in range(3)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 5))
        for _ in range(350)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 14))}" for _ in range(80)
    ]
    texts += [generate_text(rng, rng.randint(1, 9), "a b") for _ in range(120)]
    rows = list(
        zip(rng.sample(range(-500, 500), 569), texts + EDGE_CASE_TEXTS, strict=True)
    )
    with spark_settings(execution_arrow_maxRecordsPerBatch=100):
        result_df = jaccard_components(
            make_documents_df(*rows), width, percent / 100, frequencies
        ).select(RESULT_COLUMNS)
    assert to_multiset(result_df) == to_multiset(
        brute_force_components(rows, width, percent)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    comparison_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(tile_assignments_df, *args):
        side_counts = (
            F.count_if(F.col("block") == F.col(side)) for side in ("low", "high")
        )
        comparison_counts.extend(
            low_count * high_count
            for _, _, low_count, high_count in tile_assignments_df.distinct()
            .groupBy("low", "high")
            .agg(*side_counts)
            .collect()
        )
        return original_verify(tile_assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    words = generate_text(rng, 200).split()

    def make_variant(variant_id, num_changes):
        changed_indices = rng.sample(range(0, 200, 4), num_changes)
        return " ".join(
            f"own{variant_id}" if index in changed_indices else word
            for index, word in enumerate(words)
        )

    near_duplicates = [make_variant(n, 1 + n % 3) for n in range(1_500)]
    dissimilar_texts = [make_variant(n, 6) for n in range(1_500, 2_000)]
    result_df = jaccard_components(
        make_numbered_documents(
            [" ".join(words)] * 1_000 + near_duplicates + dissimilar_texts
        ),
        3,
        0.9,
    )
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        [(n, 0 if n < 2_500 else n) for n in range(3_000)]
    )
    assert sum(comparison_counts) <= 2 * 2_000


def test_cluster_near_threshold_is_verified_exactly_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 50)
    monkeypatch.setattr(jaccard_join, "_TOKENS_PER_PRODUCT", 64)
    rng = random.Random(18)
    original = generate_text(rng, 200)
    rows = list(enumerate(apply_random_edits(rng, original, 5) for _ in range(500)))
    expected = brute_force_components(rows, 3, 90)
    assert 20 < len({component for _, _, component in expected}) < 480
    assert to_multiset(
        jaccard_components(make_documents_df(*rows), 3, 0.9).select(RESULT_COLUMNS)
    ) == to_multiset(expected)


def test_counts_each_link_once_across_blocks_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 30)
    rng = random.Random(21)
    originals = [generate_text(rng, num_words) for num_words in (4, 30, 90, 200)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(500)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    rows += rows[::40]
    result_df = jaccard_components(
        make_documents_df(*rows).withColumn("copies", F.lit("mine")),
        3,
        0.9,
        (2, 8),
        count_links=True,
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS, "n_links")) == to_multiset(
        brute_force_components(rows, 3, 90, count_links=True)
    )


def test_null_and_blank_texts_have_no_links(spark):
    result_df = jaccard_components(
        make_numbered_documents([None, None, "", " "]), count_links=True
    )
    assert to_multiset(result_df.select("doc_id", "n_links")) == to_multiset(
        [(n, 0) for n in range(4)]
    )


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    rng = random.Random(9)
    long_text = generate_text(rng, 150_000)
    rows = [
        (None, "a b c"),
        (4, "a b c"),
        (4, "a b c"),
        (4, "other"),
        (None, "alone"),
        (None, None),
        (7, None),
    ]
    rows += [(9, long_text), (8, apply_random_edits(rng, long_text, 300))]
    colliding_columns = dict.fromkeys(
        ("node", "size", "tokens", "first", "component_id", "range"), F.lit("mine")
    )
    result_df = jaccard_components(
        make_documents_df(*rows).withColumns(colliding_columns)
    ).select("doc_id", "component_id", "kept")
    expected = [
        (None, 4, False),
        *[(4, 4, True)] * 3,
        *[(None, None, True)] * 2,
        (7, 7, True),
        (9, 8, False),
        (8, 8, True),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert to_multiset(
        jaccard_components(make_numbered_documents(texts)).select(RESULT_COLUMNS)
    ) == to_multiset([(n, 0, n) for n in range(len(texts))])


def test_matches_brute_force_on_sample_data(spark, samples):
    rows = read_table(spark, samples, "documents").select("doc_id", "text").collect()
    assert to_multiset(similar_documents(spark, samples)) == to_multiset(
        brute_force_components(rows, 3, 90)
    )
