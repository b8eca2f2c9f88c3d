import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.vector_dedup import SpillForest, find_near_duplicates
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosines):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def brute_force_adjacency(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def run(vectors, **options):
    return (
        find_near_duplicates(make_df(SCHEMA, *enumerate(vectors.tolist())), **options)
        .orderBy("vec_id")
        .toPandas()
    )


@pytest.mark.parametrize("table_size", [10**3, 10**6, 10**9])
def test_forest_finds_pairs_at_threshold_across_table_sizes(table_size):
    rng = np.random.default_rng(10)
    forest = SpillForest(
        table_size, threshold=0.9, recall=0.95, leaf_size=256, spill=0.1, seed=0
    )
    unit_vectors = unit(rng.standard_normal((500, 64)))
    paired_vectors = unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.9)
    left_leaves, right_leaves = (
        set(zip(*forest.descend(vectors, range(forest.trees))))
        for vectors in paired_vectors
    )
    assert len({row for row, _ in left_leaves & right_leaves}) >= 0.92 * 500
    assert len(left_leaves) > forest.trees * 500, "some vectors spill"


def test_high_recall_against_brute_force_without_false_positives(spark):
    rng = np.random.default_rng(11)
    unit_vectors = unit(rng.standard_normal((1_500, 48)))
    vectors = np.vstack(
        [
            unit_vectors,
            7
            * make_vectors_at_cosine(
                rng, unit_vectors, rng.uniform(0.88, 0.92, (1_500, 1))
            ),
        ]
    )
    actual = run(vectors, leaf_size=64)
    degrees = brute_force_adjacency(vectors).sum(axis=1)
    assert (
        actual.n_links <= degrees
    ).all() and actual.n_links.sum() >= 0.98 * degrees.sum()
    assert (
        actual.component_id
        == np.where(actual.n_links > 0, actual.vec_id % 1_500, actual.vec_id)
    ).all()


@pytest.mark.parametrize("leaf_size", [256, 4_096], ids=["in tiles", "in one task"])
def test_dense_clusters_of_exact_and_near_duplicates_match_brute_force(
    spark, leaf_size
):
    rng = np.random.default_rng(12)
    centre, other_vector = unit(rng.standard_normal((2, 16)))
    near_duplicates = make_vectors_at_cosine(rng, np.tile(centre, (1_200, 1)), 0.9995)
    chain = [
        [math.cos(step * 0.3), math.sin(step * 0.3), *[0] * 14] for step in range(6)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                near_duplicates,
                [centre] * 600,
                [other_vector] * 3,
                chain,
                rng.standard_normal((50, 16)),
            ]
        )
    )
    actual = run(vectors, leaf_size=leaf_size)
    adjacency = brute_force_adjacency(vectors)
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.component_id.tolist() == find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
    ]
    rows += [(None, [3.0, 3.0]), (None, [-1.0, 0.0]), (5, [1.0, 1.0, 0.0])]
    # The cosine similarity of this pair is exactly the threshold.
    rows += [(7, [1.0, 0.0, 0.0, 0.0]), (6, [9.0, 3.0, 3.0, 1.0])]
    colliding_columns = dict.fromkeys(
        ("vector", "node", "weight", "first", "n_links"), F.lit("mine")
    )
    actual_df = find_near_duplicates(
        make_df(SCHEMA, *rows).withColumns(colliding_columns), recall=0.99999
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None, 5)]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicates(
        make_df("vec_id bigint, embedding array<float>")
    ).collect()
