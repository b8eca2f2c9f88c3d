import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.llm.queries import document_shards, read_table
from blotter.llm.sharding import assign_shards, write_shards
from tests.builders import make_df
from tests.comparison import to_multiset

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def mixed(spark):
    source_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 4500 THEN 'books' WHEN id < 5000 THEN NULL ELSE 'rare' END"
    return spark.range(5_003).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def assert_balanced_contiguous_shards(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_and_their_prefixes_preserve_source_distribution(mixed):
    rows = assign_shards(mixed, 7).collect()
    assert_balanced_contiguous_shards(rows, 7)
    total_counts = Counter(row.source for row in rows)
    for shard in range(7):
        for prefix_size in (100, 1_000):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_size
            )
            assert all(
                abs(counts[source] - counts.total() * count / len(rows)) <= 2
                for source, count in total_counts.items()
            )


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = to_multiset(assign_shards(mixed, 7, seed=1))
    assert baseline == to_multiset(assign_shards(mixed.repartition(5), 7, seed=1))
    assert (baseline & to_multiset(assign_shards(mixed, 7, seed=2))).total() < 20


def test_single_row_sources_are_distributed_across_shards(spark):
    df = spark.range(2_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 1000, 'hot', string(id)) AS source"
    )
    singleton_counts = Counter(
        row.shard for row in assign_shards(df, 5).collect() if row.source != "hot"
    )
    assert all(160 < singleton_counts[shard] < 240 for shard in range(5))


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_handles_edge_cases_duplicates_and_column_collisions(spark, shards):
    rows = (
        [(None, None, None)] * 3
        + [(1, "same", "a")] * 4
        + [(1, "", ""), (2, "long " * 200_000, "a")]
    )
    colliding_columns = dict.fromkeys(
        ("row", "group", "place", "rank", "slice", "Shard", "slot"), F.lit("mine")
    )
    actual = assign_shards(
        make_df(SCHEMA, *rows).withColumns(colliding_columns), shards
    ).collect()
    assert_balanced_contiguous_shards(actual, shards)
    assert to_multiset([row[:-2] for row in actual]) == to_multiset(
        [(*row, *["mine"] * 5) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert not assign_shards(make_df(SCHEMA), 3).collect()


def test_written_shards_are_in_slot_order(mixed, tmp_path):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"), rows_per_file=1_000)
    part_files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(2_501))


def test_document_shards_on_sample_data(spark, samples):
    actual = document_shards(spark, samples).collect()
    assert_balanced_contiguous_shards(actual, 40)
    encoded_docs = [
        (row.doc_id, row.text.encode())
        for row in read_table(spark, samples, "documents").collect()
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert to_multiset([(*row[:4], row.grown_shard) for row in actual]) == to_multiset(
        expected
    )
