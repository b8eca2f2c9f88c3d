"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star centred on its smallest node. Each task first contracts its
local edges. Then every edge is rewired to the smallest node adjacent to either endpoint, which halves long
paths like the star operations of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014).
The number of edges never grows, and no step collects all the neighbours of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import salted_join
from blotter.scratch import materialize, materialize_with_metrics

# Number of edges a task holds in memory at a time.
_LINKS_PER_CHUNK = 2_000_000


def connected_components(df: DataFrame) -> DataFrame:
    """Label each node in the edge list ``df`` (two integer or string columns) with its smallest reachable node.

    Returns ``node`` and ``component`` for every node that has an edge to another node.
    """
    node_cols = df.columns
    edges = df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high <> low")
    # Edges produced together tend to share a component, so the first contraction runs without a shuffle.
    edges, metrics = materialize_with_metrics(edges, "links", count=F.count("*"))
    edges = edges.coalesce(1 + metrics["count"] // _LINKS_PER_CHUNK)
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_partition, edges.schema), "links"
        )
        neighbours = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
        nodes = neighbours.groupBy("node").agg(
            F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
        )
        unconverged_count = F.expr("count_if(least < node AND least <> most)")
        nodes, metrics = materialize_with_metrics(
            nodes, "nodes", unsettled=unconverged_count
        )
        labels = nodes.select("node", F.least("node", "least").alias("component"))
        if not metrics["unsettled"]:
            return labels
        # Contracted edges form stars, so only the low endpoint can be a hot key.
        labelled = salted_join(
            edges, labels.toDF("low", "low_sees"), ["low"], spread_by=F.col("high")
        )
        labelled = labelled.join(labels.toDF("high", "high_sees"), "high")
        edges = labelled.selectExpr(
            "if(low_sees <= high_sees, high, low) AS high",
            "least(low_sees, high_sees) AS low",
        )
        # Adjacent nodes tend to have close ids, so range partitioning contracts more per task than hash partitioning.
        edges = edges.repartitionByRange("high", "low")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _LINKS_PER_CHUNK:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace ``edges`` with star graphs that have the same connected components."""
    nodes, indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = find_roots(len(nodes), *np.split(indices, 2))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch([nodes[leaves], nodes[roots[leaves]]], schema=edges.schema)


def find_roots(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of nodes 0 to ``count`` - 1, using in-memory union-find.

    ``one`` and ``other`` hold the two endpoints of each edge.
    """
    parent = np.arange(count)
    while (unmerged := parent[one] != parent[other]).any():
        one = parent[one[unmerged]]
        other = parent[other[unmerged]]
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
