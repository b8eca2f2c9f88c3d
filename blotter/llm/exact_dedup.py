"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a prefix of its SHA-256. A directory maps the leading bits of a key to a bucket, so each bucket is a
key range, stored as a Parquet partition. A bucket that would overflow is split on its next bit, and the directory
doubles when the split exceeds its depth. Each bucket is processed by a single task, which resolves hash collisions by
chaining and byte comparison, so correctness never depends on hashes being unique.

Texts are equal if they are identical after ASCII lowercasing. Null is treated as an empty string.
"""

import hashlib
import json
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.frames import add_columns, record_batch, materialize_job, text_or_empty
from blotter.operators.joins import bloom_filter_by_keys
from blotter.operators.skew import salted_join
from blotter.scratch import materialize, materialize_with_metrics, new_scratch_location
from blotter.sources import files

# The directory is sent to every task, so it is capped at about a million slots. Buckets then grow and are streamed.
_MAX_DEPTH = 20
_BATCH_BYTES = 8 << 20

_FINGERPRINT_SCHEMA = pa.schema({"key": pa.int64(), "text_sha256": pa.binary()})
_ROUTED_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "key": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_ENTRY_SCHEMA = pa.schema(
    [*_ROUTED_SCHEMA, ("bytes", pa.int64()), ("collides", pa.bool_())]
)


def find_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Group ``documents`` by equal ``text`` using a temporary index. See `HashIndex.insert`."""
    spark = documents.sparkSession
    return materialize_job(
        spark,
        "copies",
        lambda: HashIndex(
            spark, new_scratch_location(spark, "index"), **index_options
        ).insert(documents),
    )


class BucketDirectory:
    """Maps the first ``depth`` bits of a key to its bucket. A bucket id is a 1 bit followed by its key prefix."""

    def __init__(self, slots: Collection[int] = (1,)):
        self.slots = np.array(slots, np.int32)

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int) -> tuple[int, int]:
        """Split the key range of ``bucket`` between two new buckets and return their ids."""
        if bucket >= len(self.slots):
            self.slots = np.repeat(self.slots, 2)
        children = 2 * bucket, 2 * bucket + 1
        for child in children:
            self.slots[_get_prefix_range(child, self.depth)] = child
        return children


def _get_prefix_range(bucket: int, depth: int) -> slice:
    """Return the range of ``depth``-bit key prefixes covered by ``bucket``."""
    free_bits = depth + 1 - bucket.bit_length()
    return slice(
        (bucket << free_bits) - (1 << depth), ((bucket + 1) << free_bits) - (1 << depth)
    )


class HashIndex:
    """A new or existing hash index in ``folder``. An existing index keeps the ``key_bits`` it was created with.

    Each insert writes the modified buckets to a new subfolder, then commits a manifest with the updated directory. A
    job that fails before the commit leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 8 << 20,
        key_bits: int = 63,
    ):
        self.spark = spark
        self.folder = folder
        self.bucket_bytes = bucket_bytes
        manifests = [
            name for name in files.list_names(spark, folder) if name.endswith(".json")
        ]
        manifest = (
            json.loads(files.read_text(spark, f"{folder}/{manifests[-1]}"))
            if manifests
            else {}
        )
        self.inserts = len(manifests)
        self.key_bits = manifest.get("key_bits", key_bits)
        self.bytes = manifest.get("bytes", 0)
        self.directory = BucketDirectory(manifest.get("slots", [1]))
        # Maps each non-empty bucket to the subfolder that stores it.
        self.homes = {
            int(bucket): subdir for bucket, subdir in manifest.get("homes", {}).items()
        }

    def entries(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return one row per distinct text in ``buckets`` (all buckets by default)."""
        selected = self.homes.keys() if buckets is None else self.homes.keys() & buckets
        paths = [
            f"{self.folder}/{self.homes[bucket]}/bucket={bucket}" for bucket in selected
        ]
        schema = _ENTRY_SCHEMA.remove(0)
        if not paths:
            # Creating the DataFrame from a list would start a second Python worker pool on every executor.
            return self.spark.createDataFrame(schema.empty_table())
        return self.spark.read.schema(from_arrow_schema(schema)).parquet(*paths)

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert ``documents`` and return each row's duplicate status against all rows inserted so far.

        Returns ``doc_id``, ``keep_id`` (the largest id with an equal text), ``group_size``, ``kept``, ``text_sha256``
        (of the lowercased text) and ``text_hash`` (``xxhash64(text)``, which distinguishes rows that share an id).
        Identical rows are all counted and returned, and all are ``kept`` if their id is the largest. A null id sorts
        below any other. Other columns are ignored, and empty input produces empty output.
        """
        texts = documents.select(
            F.col("doc_id").cast("long"),
            text_or_empty("text").alias("text"),
            F.xxhash64("text").alias("text_hash"),
        )
        hashed = (
            self._with_keys(texts)
            .withColumn("bytes", F.octet_length("text").cast("long"))
            .drop("text")
        )
        fingerprints, metrics = materialize_with_metrics(
            hashed, "fingerprints", bytes=F.sum("bytes")
        )

        directory, affected, total_bytes = self._make_room(
            fingerprints, metrics["bytes"] or 0
        )
        existing = self.entries(affected).select(
            F.col("text").cast("string"), "keep_id", "group_size"
        )
        new_subdirs = self._write_buckets(
            existing.union(texts.select("text", "doc_id", F.lit(1))), directory
        )
        subdirs = {
            bucket: subdir
            for bucket, subdir in self.homes.items()
            if bucket not in affected
        } | new_subdirs
        manifest = {
            "key_bits": self.key_bits,
            "bytes": total_bytes,
            "slots": directory.slots.tolist(),
            "homes": subdirs,
        }
        files.create_text(
            self.spark,
            f"{self.folder}/directory-{self.inserts:09d}.json",
            json.dumps(manifest),
        )
        self.inserts, self.bytes, self.directory, self.homes = (
            self.inserts + 1,
            total_bytes,
            directory,
            subdirs,
        )
        return self._look_up(fingerprints, texts)

    def _with_keys(self, texts: DataFrame) -> DataFrame:
        key_bits = self.key_bits
        return add_columns(
            texts,
            F.col("text"),
            _FINGERPRINT_SCHEMA,
            lambda chunk: _hash_texts(pc.ascii_lower(chunk), key_bits),
        )

    def _make_room(
        self, fingerprints: DataFrame, new_bytes: int
    ) -> tuple[BucketDirectory, set[int], int]:
        """Plan bucket splits. Return the new directory, the existing buckets to rewrite and the new size in bytes."""
        # Keys are uniformly distributed, so three bits beyond the average bucket depth are enough to size every bucket.
        required_depth = (
            (self.bytes + new_bytes) // self.bucket_bytes
        ).bit_length() + 3
        depth = max(
            self.directory.depth, min(required_depth, _MAX_DEPTH, self.key_bits)
        )
        keys = fingerprints.selectExpr("key", "bytes", "1 AS new").union(
            self.entries().selectExpr("key", "bytes", "0")
        )
        distinct_keys = keys.groupBy("key").agg(
            F.max("bytes").alias("bytes"), F.max("new").alias("new")
        )
        stats = (
            distinct_keys.groupBy(F.shiftright("key", self.key_bits - depth))
            .sum("bytes", "new")
            .toArrow()
        )
        sizes, insert_counts = np.zeros((2, 1 << depth), np.int64)
        sizes[stats[0].to_numpy()], insert_counts[stats[0].to_numpy()] = (
            stats[1].to_numpy(),
            stats[2].to_numpy(),
        )

        directory = BucketDirectory(self.directory.slots)
        affected = {
            bucket
            for bucket in set(directory.slots.tolist())
            if insert_counts[_get_prefix_range(bucket, depth)].any()
        }
        pending = list(affected)
        while pending:
            bucket = pending.pop()
            prefix_sizes = sizes[_get_prefix_range(bucket, depth)]
            if (
                prefix_sizes.sum() > self.bucket_bytes
                and np.count_nonzero(prefix_sizes) > 1
            ):
                pending += directory.split(bucket)
        return directory, affected, int(sizes.sum())

    def _write_buckets(
        self, groups: DataFrame, directory: BucketDirectory
    ) -> dict[int, str]:
        """Partition ``groups`` by bucket, deduplicate and write them, and return each written bucket's subfolder."""
        key_bits = self.key_bits

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Pre-aggregate duplicates to limit skew: a frequent text is shuffled only once per batch.
            for batch in ragged.iter_releasing_memory(batches):
                lowercased = pa.table(batch).set_column(
                    0, "text", pc.ascii_lower(batch["text"])
                )
                grouped = lowercased.group_by("text", use_threads=False)
                for chunk in grouped.aggregate(
                    [("keep_id", "max"), ("group_size", "sum")]
                ).to_batches(1_000):
                    keys, _ = _hash_texts(chunk["text"], key_bits)
                    buckets = directory.slots[keys >> (key_bits - directory.depth)]
                    yield record_batch(_ROUTED_SCHEMA, buckets, keys, *chunk.columns)

        routed = (
            groups.mapInArrow(assign_buckets, from_arrow_schema(_ROUTED_SCHEMA))
            .repartition("bucket")
            .sortWithinPartitions("key")
        )
        subdir = f"buckets-{uuid4().hex[:12]}"
        entries = routed.mapInArrow(
            _deduplicate_sorted_batches, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries.write.partitionBy("bucket").parquet(
            f"{self.folder}/{subdir}", compression="zstd"
        )
        names = files.list_names(self.spark, f"{self.folder}/{subdir}")
        return {
            int(name.removeprefix("bucket=")): subdir
            for name in names
            if name.startswith("bucket=")
        }

    def _look_up(self, fingerprints: DataFrame, texts: DataFrame) -> DataFrame:
        """Join each inserted row to its index entry by key, also comparing text bytes where keys collide."""
        entries = self.entries()
        non_colliding = entries.where("NOT collides").select(
            "key", "keep_id", "group_size"
        )
        matches = salted_join(
            fingerprints.drop("bytes"),
            non_colliding,
            ["key"],
            spread_by=F.col("doc_id"),
        )
        if not entries.where("collides").isEmpty():
            chains = materialize(
                entries.where("collides").withColumnRenamed("text", "stored"), "chains"
            )
            # Re-fetch only the few texts whose keys collide.
            candidate_hashes = bloom_filter_by_keys(
                fingerprints, chains.select("key")
            ).select("text_hash")
            candidates = materialize(
                self._with_keys(bloom_filter_by_keys(texts, candidate_hashes)),
                "collided",
            )
            is_equal = F.translate("text", ascii_uppercase, ascii_lowercase).cast(
                "binary"
            ) == F.col("stored")
            verified = salted_join(
                candidates, chains, ["key"], spread_by=F.col("doc_id")
            ).where(is_equal)
            matches = matches.union(verified.select(matches.columns))
        return matches.select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
            "text_hash",
        )


def _hash_texts(texts: pa.Array, key_bits: int) -> tuple[np.ndarray, list[bytes]]:
    """Return the index key and SHA-256 digest of each text."""
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
    return (
        np.array(
            [int.from_bytes(digest[:8]) >> 64 - key_bits for digest in digests],
            np.int64,
        ),
        digests,
    )


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by key into one entry per distinct text, building only one collision chain at a time."""
    rows = (
        row
        for batch in ragged.rebatch(batches, "text", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, key_rows in groupby(rows, itemgetter("key")):
        chain: list[dict] = []
        for row in key_rows:
            if entry := next(
                (entry for entry in chain if entry["text"] == row["text"]), None
            ):
                entry["group_size"] += row["group_size"]
                entry["keep_id"] = max(
                    {entry["keep_id"], row["keep_id"]} - {None}, default=None
                )
            else:
                chain.append(row)
        buffer += [
            entry | {"bytes": len(entry["text"]), "collides": len(chain) > 1}
            for entry in chain
        ]
        buffered_bytes += sum(len(entry["text"]) for entry in chain)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= 10_000:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
