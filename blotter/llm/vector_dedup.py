"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane. Vectors close to the plane spill into both children.
Vectors in the same leaf are compared exactly, and the links from all leaves are merged into connected components.

The hyperplanes are derived from a seed, so no fitting is needed and any task can route any vector. Each leaf uses this
to skip links already counted in an earlier leaf. It then emits one row per vector rather than one per pair.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.frames import add_columns, record_batch, materialize_job
from blotter.llm.groups import with_component_min
from blotter.operators.components import find_roots
from blotter.operators.skew import salted_join
from blotter.scratch import materialize, materialize_with_metrics

# Size of the pool of random hyperplanes that tree nodes draw from.
_DIRECTIONS = 1_024
# Trees are searched in passes to limit disk usage to about this many copies of the vectors.
_COPIES_PER_PASS = 3
# The list of oversized leaves is broadcast, so its length is capped. Any other leaf is compared in a single task.
_MAX_TILED_LEAVES = 100_000
# Maximum number of rows and columns in a task's cosine similarity matrix.
_CHUNK_SIZE = 1_024
# Single precision is only used to select candidates for verification. This margin far exceeds its rounding error.
_SCREENING_MARGIN = 0.001

_LEAF_SCHEMA = pa.schema({"leaves": pa.list_(pa.int64())})
_LINK_RESULT_SCHEMA = pa.schema(dict.fromkeys(("node", "partners", "root"), pa.int64()))


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    leaf_size: int = 4_096,
    spill: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``, in double precision.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall`` regardless of the
    data, and more similar pairs with higher probability. Tree depth is chosen so that uniformly distributed vectors
    give at most ``leaf_size`` per leaf. A leaf over twice that size, such as a dense cluster of near-duplicates, is
    split into tiles and compared by several tasks.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    that is the row's own id) for each row. A vector that is null, empty or zero, or has a null or non-finite element,
    is never linked, nor are vectors of different dimensions. Duplicate rows are all returned and link to each other.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input gives
    empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and spill >= 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and spill must not be negative"
        )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )

    def build_components() -> DataFrame:
        # Deduplicate identical vectors so each is searched once, weighted by its row count.
        distinct = hashed.dropna(subset="digest").groupBy("digest", "embedding")
        distinct = distinct.agg(
            F.count("*").alias("weight"), F.min("vec_id").alias("first")
        )
        with_node_ids = distinct.withColumn("node", F.monotonically_increasing_id())
        nodes, metrics = materialize_with_metrics(
            with_node_ids, "vectors", count=F.count("*")
        )
        forest = SpillForest(
            metrics["count"], threshold, recall, leaf_size, spill, seed
        )
        pass_results = [
            materialize(_search_trees(nodes, forest, trees), "findings")
            for trees in forest.passes()
        ]
        matches = reduce(DataFrame.union, pass_results)

        link_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = with_component_min(
            nodes.drop("embedding"), matches.select("node", "root")
        )
        components = components.join(link_counts, "node", "left")
        component_id = F.coalesce("first", "vec_id")
        return salted_join(
            hashed, components, ["digest"], spread_by=F.col("vec_id"), how="left"
        ).select(
            "vec_id",
            F.expr("coalesce(weight - 1, 0) + coalesce(partners, 0)").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_job(vectors.sparkSession, "near-duplicates", build_components)


class SpillForest:
    """A forest over ``num_vectors`` vectors, sized so a pair at ``threshold`` shares a leaf with probability ``recall``.

    A vector spills if its projection is within ``spill`` standard deviations of a plane. Node ``n`` has children ``2n``
    and ``2n + 1``, and root ids are chosen so that node ids are unique across trees.
    """

    def __init__(
        self,
        num_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ):
        self.threshold = threshold
        self.leaf_size = leaf_size
        self.spill = spill
        self.seed = seed
        normal = NormalDist()
        self.depth = max(
            2,
            math.ceil(
                math.log(leaf_size / max(num_vectors, 1)) / math.log(normal.cdf(spill))
            ),
        )
        self.copies_per_tree = (2 * normal.cdf(spill)) ** self.depth
        # A pair's projections are correlated normals. The pair is split if they fall beyond opposite spill margins.
        residual = NormalDist(0, math.sqrt(max(1 - threshold**2, 1e-12)))
        step = 0.001
        grid = np.arange(spill + step / 2, 8, step)
        split_prob = (
            2
            * step
            * sum(normal.pdf(x) * residual.cdf(-spill - threshold * x) for x in grid)
        )
        tree_miss_prob = max(1 - (1 - split_prob) ** self.depth, 1e-12)
        self.trees = math.ceil(math.log(1 - recall) / math.log(tree_miss_prob))
        self._normals = np.empty((_DIRECTIONS, 0))

    def passes(self) -> list[range]:
        """Return the range of trees to search in each pass."""
        step = max(1, int(_COPIES_PER_PASS / self.copies_per_tree))
        return [
            range(self.trees)[start : start + step]
            for start in range(0, self.trees, step)
        ]

    def up_to(self, leaf: int) -> range:
        """Return the trees up to and including the one that contains ``leaf``."""
        return range((leaf >> self.depth) - self.trees + 1)

    def descend(
        self, matrix: np.ndarray, trees: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the rows of ``matrix`` through ``trees``, returning a row index and leaf id for each leaf reached."""
        if self._normals.shape[1] != matrix.shape[1]:
            self._normals = np.random.default_rng(self.seed).standard_normal(
                (_DIRECTIONS, matrix.shape[1])
            )
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        row_idx, tree_idx = np.divmod(
            np.arange(len(unit_vectors) * len(trees)), len(trees)
        )
        node = self.trees + trees.start + tree_idx
        for _ in range(self.depth):
            normals = self._normals[
                ragged.splitmix64(node.astype(np.uint64)) % np.uint64(_DIRECTIONS)
            ]
            projection = np.einsum("ij,ij->i", unit_vectors[row_idx], normals)
            parent_idx, side = np.nonzero(
                np.column_stack([projection <= self.spill, projection > -self.spill])
            )
            row_idx = row_idx[parent_idx]
            node = 2 * node[parent_idx] + side
        return row_idx, node


def _search_trees(nodes: DataFrame, forest: SpillForest, trees: range) -> DataFrame:
    """Search ``trees``, returning a row for each ``node`` with new links in a leaf tile.

    ``partners`` is the total weight of the newly linked nodes, and ``root`` is a node in the same component.
    """

    def assign_leaves(vectors: pa.Array) -> list[pa.Array]:
        assignments = [
            (rows, *forest.descend(matrix, trees))
            for rows, matrix in _group_by_dimension(vectors)
        ]
        row_idx = np.concatenate(
            [rows[local_idx] for rows, local_idx, _ in assignments]
        )
        leaves = np.concatenate([leaves for _, _, leaves in assignments])[
            np.argsort(row_idx, kind="stable")
        ]
        return [
            pa.LargeListArray.from_arrays(
                ragged.lengths_to_offsets(np.bincount(row_idx)), leaves
            )
        ]

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        leaf, _, low, high = (part.as_py() for part in key)
        return pa.table(_compare_tile(tile, forest, leaf, across=low != high))

    with_leaves = add_columns(
        nodes, F.col("embedding"), _LEAF_SCHEMA, assign_leaves, slice_size=1 << 18
    )
    exploded = with_leaves.select(
        "node", "weight", "embedding", F.explode("leaves").alias("leaf")
    )
    num_blocks = F.ceil(F.count("*") / (2 * forest.leaf_size)).alias("blocks")
    oversized = (
        exploded.groupBy("leaf")
        .agg(num_blocks)
        .where("blocks > 1")
        .orderBy(F.desc("blocks"), "leaf")
    )
    with_blocks = exploded.join(
        F.broadcast(oversized.limit(_MAX_TILED_LEAVES)), "leaf", "left"
    ).fillna({"blocks": 1})
    tiled = with_blocks.selectExpr(
        "*",
        "pmod(hash(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS facing",
    )
    tile_keys = {
        "length": F.size("embedding"),
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    tiled = tiled.withColumns(tile_keys).drop("blocks", "facing")
    return tiled.groupBy("leaf", *tile_keys).applyInArrow(
        compare, from_arrow_schema(_LINK_RESULT_SCHEMA)
    )


def _compare_tile(
    tile: pa.Table, forest: SpillForest, leaf: int, across: bool
) -> pa.RecordBatch:
    """Compare vectors pairwise within one block of a leaf or, if ``across``, between two blocks."""
    [(_, matrix)] = _group_by_dimension(tile["embedding"].combine_chunks())
    node, weight, block = (
        tile[name].to_numpy() for name in ("node", "weight", "block")
    )
    norms = np.linalg.norm(matrix, axis=1)
    chunk_pairs = partial(_chunk_pairs, block=block, across=across)

    unit_vectors = (matrix / norms[:, None]).astype(np.float32)
    is_candidate = np.zeros(len(matrix), bool)
    for left, right in chunk_pairs(np.arange(len(matrix))):
        is_similar = (
            unit_vectors[left] @ unit_vectors[right].T
            >= forest.threshold - _SCREENING_MARGIN
        )
        if left is right:
            np.fill_diagonal(is_similar, False)
        is_candidate[left] |= is_similar.any(axis=1)
        is_candidate[right] |= is_similar.any(axis=0)

    link_counts = np.zeros(len(matrix), np.int64)
    root = np.arange(len(matrix))
    for left, right in chunk_pairs(np.flatnonzero(is_candidate)):
        adjacency = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= forest.threshold
        )
        adjacency = np.triu(adjacency, 1) if left is right else adjacency
        _drop_already_compared(adjacency, matrix[left], matrix[right], forest, leaf)
        i, j = np.nonzero(adjacency)
        np.add.at(link_counts, left[i], weight[right[j]])
        np.add.at(link_counts, right[j], weight[left[i]])
        root = find_roots(len(root), root[left[i]], root[right[j]])[root]
    return record_batch(_LINK_RESULT_SCHEMA, node, link_counts, node[root]).filter(
        link_counts > 0
    )


def _chunk_pairs(
    rows: np.ndarray, block: np.ndarray, across: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return pairs of chunks of ``rows`` that cover each vector pair in a tile exactly once."""
    row_groups = [rows[block[rows] == block_id] for block_id in np.unique(block)]
    chunks = [
        group[start : start + _CHUNK_SIZE]
        for group in row_groups
        for start in range(0, len(group), _CHUNK_SIZE)
    ]
    pairs = combinations_with_replacement(chunks, 2)
    return (
        (left, right)
        for left, right in pairs
        if (block[left[0]] != block[right[0]]) == across
    )


def _drop_already_compared(
    adjacency: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    forest: SpillForest,
    leaf: int,
) -> None:
    """Clear, in place, the links between rows of ``left`` and ``right`` that share a leaf earlier than ``leaf``."""
    for tree in forest.up_to(leaf):
        i = np.flatnonzero(adjacency.any(axis=1))
        j = np.flatnonzero(adjacency.any(axis=0))
        left_idx, left_leaf = forest.descend(left[i], range(tree, tree + 1))
        right_idx, right_leaf = forest.descend(right[j], range(tree, tree + 1))
        for earlier_leaf in np.intersect1d(left_leaf[left_leaf < leaf], right_leaf):
            adjacency[
                np.ix_(
                    i[left_idx[left_leaf == earlier_leaf]],
                    j[right_idx[right_leaf == earlier_leaf]],
                )
            ] = False


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per vector dimension. Rows are scaled by powers of two to keep squares finite."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
