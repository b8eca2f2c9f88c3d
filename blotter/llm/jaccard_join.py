"""An exact Jaccard self-join on word shingles, by prefixes of token combinations.

Two sets that overlap enough must share a token among their rarest few. That is a poor filter when those tokens are
still common, so the prefix is extended until the sets must share two or three tokens of a frequent class, and these are
indexed as combinations. Rare tokens are indexed singly. See Wang et al., "Local Similarity Search for Unstructured
Text" (2016).

The join yields connected components, so pairs that are already connected need no test. Each set is first verified
against the leaders of its signatures, which connects a crowd of near copies in linear work. Then all candidates whose
sets are still apart are verified, block against block, so that even a crowd just below the threshold is never listed
pair by pair. No link that would change a component is missed.

If the links of each document are to be counted as well, no candidate is spared. Every set lies in one block, so each
pair meets in one tile only, which reports a number per set.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.frames import record_batch, materialize_job
from blotter.llm.groups import with_components, with_component_min
from blotter.llm.shingles import build_shingle_sets, min_token_for_frequency
from blotter.operators.components import connected_components, find_roots
from blotter.operators.skew import salted_join
from blotter.scratch import materialize

_BATCH_BYTES = 2 << 20
# The usual limits of a block of sets, and how many tokens of two blocks are multiplied at a time.
_BLOCK_SETS, _BLOCK_TOKENS = 2_000, 1_000_000
_TOKENS_PER_PRODUCT = 1_024
# A tile can hold millions of similar pairs. They are listed for this many sets at a time.
_SETS_PER_STRIP = 128

# Within one tile: a ``root`` that the set is connected with, and how many documents have a set that is similar to it.
_LINK_RESULT_SCHEMA = pa.schema(dict.fromkeys(("node", "root", "partners"), pa.int64()))
# ``reach`` is the most shingles that the set can share with one whose first common signature this is.
_POSTING_SCHEMA = pa.schema(
    dict.fromkeys(("signature", "reach", "node", "size", "typicality"), pa.int64())
)


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_frequencies: Sequence[int] = (32, 1024),
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are what lies between ASCII white space, with A to Z in lower case. A shorter text is one shingle, and a text
    that is null or has no word links with nothing. Shingles are compared by 56-bit hashes. A shingle is indexed in
    combinations of one more token for each of ``class_frequencies`` that its document frequency reaches; they affect
    only the cost.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links), ``kept`` (whether
    it is that first document) and ``text_hash`` (``xxhash64(text)``, which tells apart rows that share an id). Repeated
    rows are all returned, with the same values. A null id names a component only if it has no other. Other columns are
    ignored, and an empty table gives an empty one.

    ``count_links`` adds ``n_links``, the exact number of other rows that a row links with, its own repeats included.
    Equal texts cost nothing extra, but a crowd of n different near copies then takes n² comparisons, spread over tasks.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact = Fraction(threshold).limit_denominator(10**6)

    def join() -> DataFrame:
        described = materialize(
            build_shingle_sets(documents, width, exact), "described"
        )
        described = described.withColumn(
            "own", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
        )
        sets = materialize(_deduplicate_sets(described), "sets")
        postings = _find_shared_postings(sets, exact, class_frequencies)
        nodes = sets.select("node", "set_key", "first", "copies")
        if count_links:
            known = _with_link_counts(nodes, _verify_all_pairs(postings, sets, exact))
        else:
            known = with_component_min(
                nodes, _find_spanning_links(postings, sets, exact)
            )

        rows = salted_join(
            described, known, ["set_key"], spread_by=F.col("own"), how="left"
        )
        first = F.coalesce("first", "own")
        kept = (first == F.col("own")).alias("kept")
        counts = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        return rows.select(
            "doc_id",
            "n_shingles",
            first["doc_id"].alias("component_id"),
            kept,
            "text_hash",
            *counts,
        )

    return materialize_job(documents.sparkSession, "components", join)


def _deduplicate_sets(described: DataFrame) -> DataFrame:
    """One ``node`` for all documents that are interchangeable, with the ``first`` of these ``copies``."""
    sets = described.where("set_key IS NOT NULL").groupBy("set_key")
    return sets.agg(
        F.min("own").alias("first"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("size"),
        F.max("tokens").alias("tokens"),
    ).withColumn("node", F.monotonically_increasing_id())


def _with_link_counts(nodes: DataFrame, findings: DataFrame) -> DataFrame:
    """Give ``nodes`` the first document of their component, and the ``n_links`` that each of their documents has."""
    findings = materialize(findings, "findings")
    partners = findings.groupBy("node").agg(F.sum("partners").alias("partners"))
    known = with_component_min(nodes, findings.select("node", "root")).join(
        partners, "node", "left"
    )
    return known.withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("partners"))


def prefix_signatures(
    tokens: np.ndarray, size: int, threshold: Fraction, class_starts: np.ndarray
) -> dict[int, int]:
    """The signatures of a set of ``size`` shingles that shares the sorted ``tokens``, each with its reach.

    The tokens of class k are hashed into lots, and every k tokens of a lot form a signature. Until two sets have a
    signature in common, they share at most k - 1 tokens per lot, so every further token is one that the other set
    lacks. The prefix ends when it would lack more than ``threshold`` allows.

    Larger sets use more lots, which keeps the combinations few. A pair meets under the number of its smaller set.
    """
    needed = math.ceil(threshold * size)
    spare_per_lot = sum(range(len(class_starts) + 1))
    signatures: dict[int, int] = {}
    for lots in {
        _count_buckets(partner, threshold, spare_per_lot) for partner in (needed, size)
    }:
        reach, earlier = len(tokens), defaultdict(list)
        prefix = tokens[: reach - needed + 1 + lots * spare_per_lot]
        companions = np.searchsorted(class_starts, prefix, "right") * (lots > 0)
        for token, count in zip(prefix.tolist(), companions.tolist()):
            if reach < needed:
                break
            lot = earlier[count, token % lots] if count else []
            for others in combinations(lot, count):
                signature = sum(others, token) % 2**63
                signatures[signature] = max(reach, signatures.get(signature, 0))
            reach -= len(lot) >= count
            lot.append(token)
    return signatures


def _count_buckets(size: int, threshold: Fraction, spare_per_lot: int) -> int:
    """About one lot per prefix token, yet so few that a sufficient overlap must fill one. Tiny sets have none."""
    floor = 1 << (size.bit_length() - 1)
    return min(
        math.ceil((1 - threshold) * floor),
        (math.ceil(threshold * floor) - 1) // max(spare_per_lot, 1),
    )


def _build_inverted_index(
    sets: DataFrame, threshold: Fraction, class_frequencies: Sequence[int]
) -> DataFrame:
    class_starts = min_token_for_frequency(np.sort(class_frequencies))

    def postings(some: pa.RecordBatch) -> pa.RecordBatch:
        signatures = []
        reaches = []
        counts = []
        typicality = []
        for size, content in zip(some["size"].to_pylist(), some["tokens"].to_pylist()):
            tokens = np.frombuffer(content, np.uint64)
            own = prefix_signatures(tokens, size, threshold, class_starts)
            signatures += own
            reaches += own.values()
            counts.append(len(own))
            # The original of many near copies has no shingle of its own, and even its rarest is common.
            typicality.append(len(tokens) - size or int(tokens[0]) >> 56)
        of_set = some["node"].to_numpy(), some["size"].to_numpy(), typicality
        return record_batch(
            _POSTING_SCHEMA, signatures, reaches, *np.repeat(of_set, counts, axis=1)
        )

    def index_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(postings, ragged.rebatch(batches, "tokens", _BATCH_BYTES))

    return sets.select("node", "size", "tokens").mapInArrow(
        index_task, from_arrow_schema(_POSTING_SCHEMA)
    )


def _find_shared_postings(
    sets: DataFrame, threshold: Fraction, class_frequencies: Sequence[int]
) -> DataFrame:
    """The postings of the signatures that several sets have, with the number of those ``members`` and two leaders."""
    postings = materialize(
        _build_inverted_index(sets, threshold, class_frequencies), "postings"
    )
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.max(F.struct("typicality", "size", "node")).alias("typical"),
        F.max(F.struct(F.xxhash64("node").alias("lot"), "node")).alias("drawn"),
    )
    shared = salted_join(
        postings, buckets.where("members > 1"), ["signature"], spread_by=F.col("node")
    )
    return materialize(shared.drop("typicality"), "shared")


def _find_spanning_links(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Links that connect the same sets as all similar pairs would."""
    labels = connected_components(
        _verify(_assign_leader_tiles(postings), sets, threshold).select("node", "root")
    )
    labelled = materialize(
        with_components(postings.drop("typical", "drawn"), labels), "labelled"
    )
    findings = _verify(
        _assign_candidate_tiles(_find_cross_component_candidates(labelled, threshold)),
        sets,
        threshold,
    )
    return labels.union(findings.select("node", "root"))


def _verify_all_pairs(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Findings that count each similar pair exactly once. No two sets are taken as connected beforehand."""
    apart = postings.drop("typical", "drawn").withColumn("component", F.col("node"))
    return _verify(
        _assign_candidate_tiles(_find_cross_component_candidates(apart, threshold)),
        sets,
        threshold,
    )


def _assign_leader_tiles(postings: DataFrame) -> DataFrame:
    """Tiles in which each set meets the most typical set among its signatures, and one that is drawn by lot."""
    best = (
        F.max(F.struct(leader, "members", "signature")).alias(leader)
        for leader in ("typical", "drawn")
    )
    followers = postings.groupBy("node", "size").agg(*best)
    both = "typical.typical.node, typical.members, typical.signature, drawn.drawn.node, drawn.members, drawn.signature"
    followers = followers.selectExpr(
        "node", "size", f"stack(2, {both}) AS (leader, members, signature)"
    )
    block = F.xxhash64(
        "signature",
        F.pmod(
            F.hash("node"), _count_blocks(F.col("members"), F.expr("members * size"))
        ),
    )
    tiles = followers.where("node <> leader").select(
        "node", F.col("leader").alias("low"), block.alias("high")
    )
    return tiles.selectExpr(
        "stack(2, node, high, low, low) AS (node, block)", "low", "high"
    )


def _count_blocks(sets: Column, tokens: Column) -> Column:
    return F.ceil(F.greatest(sets / _BLOCK_SETS, tokens / _BLOCK_TOKENS))


def _find_cross_component_candidates(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """The sets that share a signature with one of another component, and may overlap enough with it.

    Each set that ``probes`` a ``signature`` and ``cell`` is a candidate with all that are listed there and do not.
    """
    node = F.col("node")
    parties = postings.groupBy("signature", "component").count().groupBy("signature")
    parties = parties.agg(
        F.count("*").alias("parties"),
        F.expr("max_by(component, (count, component)) AS main"),
    )
    members = salted_join(
        postings, parties.where("parties > 1"), ["signature"], spread_by=node
    )
    # Sets of like size and reach form a cell, so that whole cells can be ruled out before any pair is formed.
    cell = F.floor(100 * F.log("size")) * 10_000 + F.floor(100 * F.log("reach"))
    members = members.withColumns(
        {"cell": cell, "outside": F.col("component") != F.col("main")}
    )
    members = materialize(members.drop("parties", "main"), "members")

    # Of any such pair, at least one set is outside the signature's largest component. Only those search.
    cells = members.groupBy("signature", "cell").agg(
        F.min("size").alias("least"), F.max("reach").alias("most")
    )
    probes = salted_join(
        members.where("outside").drop("cell"), cells, ["signature"], spread_by=node
    )
    probes = probes.where(
        _meets_threshold(
            F.least("reach", "most"), F.col("size") + F.col("least"), threshold
        )
    )
    probed = salted_join(
        members,
        probes.select("signature", "cell").distinct(),
        ["signature", "cell"],
        node,
    )
    listed = ["signature", "cell", "members", "node", "size"]
    return probes.select(*listed, F.lit(True).alias("probes")).union(
        probed.select(*listed, F.lit(False))
    )


def _assign_candidate_tiles(candidates: DataFrame) -> DataFrame:
    """Tiles in which all ``candidates`` meet. A set visits each block in which it has any, once."""
    node = F.col("node")
    candidates = materialize(candidates, "candidates")
    placed = materialize(
        candidates.join(_assign_blocks(candidates), "node").drop("members", "size"),
        "placed",
    )
    opposite = placed.selectExpr(
        "signature", "cell", "NOT probes AS probes", "block AS facing"
    ).distinct()
    visits = salted_join(
        placed, opposite, ["signature", "cell", "probes"], spread_by=node
    )
    return visits.selectExpr(
        "node",
        "block",
        "least(block, facing) AS low",
        "greatest(block, facing) AS high",
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """The ``block`` of each ``node``. Sets go together if the most crowded signature near them is the same."""
    crowded = candidates.groupBy("node").agg(
        F.max(F.struct("members", "signature")).alias("home")
    )
    nearby = (
        candidates.join(crowded, "node")
        .groupBy("signature")
        .agg(F.max("home").alias("home"))
    )
    homed = salted_join(
        candidates, nearby, ["signature"], spread_by=F.col("node")
    ).groupBy("node", "size")
    homed = materialize(homed.agg(F.max("home")["signature"].alias("home")), "homes")
    needed = _count_blocks(F.count("*"), F.sum("size")).alias("blocks")
    homed = salted_join(
        homed, homed.groupBy("home").agg(needed), ["home"], spread_by=F.col("node")
    )
    return homed.selectExpr("node", "xxhash64(home, pmod(hash(node), blocks)) AS block")


def _verify(visits: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Send each ``node`` of a ``block`` to the tiles of a ``low`` and a ``high`` block, and link similar sets there."""

    def compare(tile: pa.Table) -> pa.Table:
        return pa.table(_link_tile(tile.combine_chunks().to_batches()[0], threshold))

    visits = materialize(visits.distinct(), "visits")
    filled = salted_join(
        visits,
        sets.drop("set_key", "first"),
        ["node"],
        spread_by=F.struct("low", "high"),
    )
    return filled.groupBy("low", "high").applyInArrow(
        compare, from_arrow_schema(_LINK_RESULT_SCHEMA)
    )


def _link_tile(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """At most one finding per set, connecting the similar sets of a ``low`` and a ``high`` block, which may be one."""
    node, size, copies, block = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "block")
    )
    one, other = (
        np.flatnonzero(block == tile[side].to_numpy()) for side in ("low", "high")
    )
    overlap = _count_overlaps(tile["tokens"], one, other)
    is_one_block = np.array_equal(one, other)
    root = np.arange(len(tile))
    partners = np.zeros(len(tile), np.int64)
    for start in range(0, len(one), _SETS_PER_STRIP):
        strip = slice(start, start + _SETS_PER_STRIP)
        similar = _meets_threshold(
            overlap[strip].astype(np.int64),
            size[one[strip], None] + size[other],
            threshold,
        )
        i, j = np.nonzero(np.triu(similar, start + 1) if is_one_block else similar)
        i, j = one[start + i], other[j]
        np.add.at(partners, i, copies[j])
        np.add.at(partners, j, copies[i])
        root = find_roots(len(tile), root[i], root[j])[root]
    return record_batch(_LINK_RESULT_SCHEMA, node, node[root], partners).filter(
        partners > 0
    )


def _count_overlaps(tokens: pa.Array, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many ``tokens`` each set at the positions ``one`` shares with each at the positions ``other``."""
    data, offsets = ragged.flatten(tokens)
    column, _ = pd.factorize(data.view(np.uint64))
    is_repeated = np.bincount(column) > 1
    holder = np.repeat(np.arange(len(tokens)), np.diff(offsets) // 8)[
        is_repeated[column]
    ]
    product, column = np.divmod(
        (np.cumsum(is_repeated) - 1)[column[is_repeated[column]]], _TOKENS_PER_PRODUCT
    )

    overlap = np.zeros((len(one), len(other)), np.int32)
    for these in np.split(
        np.argsort(product, kind="stable"), np.cumsum(np.bincount(product))[:-1]
    ):
        holds = np.zeros((len(tokens), column[these].max(initial=0) + 1), np.float32)
        holds[holder[these], column[these]] = 1
        overlap += (holds[one] @ holds[other].T).astype(np.int32)
    return overlap


def _meets_threshold(overlap, sizes, threshold: Fraction):
    """Whether sets with so much ``overlap`` and ``sizes`` in sum are similar. Takes arrays or columns."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )
