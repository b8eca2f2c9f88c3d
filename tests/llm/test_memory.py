"""Tests for operator memory overhead outside the executor heap. All texts and sets are synthetic."""

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from blotter.llm import jaccard_join
from blotter.llm.exact_dedup import HashIndex
from blotter.llm.frames import add_columns
from blotter.llm.shingles import hash_shingles
from tests.llm.corpus import make_numbered_documents, generate_text


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_empty_index_starts_no_python_workers(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path / "index"))
    empty_df = index.entries()
    assert "PythonRDD" not in empty_df._jdf.queryExecution().toRdd().toDebugString()
    index.insert(make_numbered_documents(["a"]))
    assert not empty_df.collect() and empty_df.schema == index.entries().schema


def test_workers_use_small_batches_and_system_allocator(spark):
    def get_batch_stats(texts):
        return [
            [texts.nbytes] * len(texts),
            [pa.default_memory_pool().backend_name] * len(texts),
        ]

    stats_schema = pa.schema({"bytes": pa.int64(), "allocator": pa.string()})
    stats_df = add_columns(
        spark.range(2_000, numPartitions=1),
        F.expr("rpad(id, 5000, 'x')"),
        stats_schema,
        get_batch_stats,
        1 << 30,
    )
    max_batch_bytes, allocators = stats_df.agg(
        F.max("bytes"), F.collect_set("allocator")
    ).first()
    assert max_batch_bytes <= 4 << 20 and allocators == ["system"]


def test_hash_shingles_uses_bounded_memory_per_word():
    rng = random.Random(3)
    _, peak_bytes = measure_peak_memory(
        hash_shingles, pa.array([generate_text(rng, 500) for _ in range(200)]), 5
    )
    assert peak_bytes < 80 * 500 * 200


def test_full_tile_of_similar_sets_does_not_materialize_all_pairs():
    node_ids = np.arange(4_000)
    shared_values = {
        "size": 51,
        "copies": 1,
        "low": 0,
        "high": 1,
        "tokens": np.arange(50).tobytes(),
    }
    tile = {"node": node_ids, "block": node_ids % 2} | {
        name: [value] * len(node_ids) for name, value in shared_values.items()
    }
    result, peak_bytes = measure_peak_memory(
        jaccard_join._link_tile, pa.record_batch(tile), Fraction(4, 5)
    )
    assert result.to_pylist() == [
        {"node": node_id, "root": 0, "partners": 2_000} for node_id in range(4_000)
    ]
    assert peak_bytes < 80 << 20
