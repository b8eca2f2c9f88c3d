"""Word shingles and their exact document frequencies.

Most shingles occur in only one document and cannot be part of an intersection, so a document is fully described by its
shingle count and its shared shingles. Finding the shared ones requires shuffling all shingles, packed to eight bytes
each: a block of documents sends one row to each hash range and receives the shingles that occur in multiple documents.
Shingles are deduplicated within a block before the shuffle, so common shingles do not cause skew.

A shingle is represented by a token: a 56-bit hash plus a high byte that grows with the logarithm of its document
frequency. Sorting tokens therefore puts rare shingles first, in the same order for all documents.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.frames import record_batch, text_or_empty
from blotter.session import limit_arrow_batches

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 4
_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_RANGE = 8 << 20
# The low 16 bits of a packed shingle store its document's index in the block, or this flag plus its document count.
_MULTIPLE_FLAG = 1 << 15

_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "n_shingles"), pa.int64())
)
# A block's metadata row has a negative range. It lists the documents and the postings of shingles with _MULTIPLE_FLAG.
_MESSAGE_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "block": pa.int64(),
        "shingles": pa.binary(),
        "holders": pa.binary(),
        "documents": pa.list_(pa.struct(_DOCUMENT_SCHEMA)),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    [*_DOCUMENT_SCHEMA, ("set_key", pa.binary()), ("tokens", pa.binary())]
)


def min_token_for_frequency(frequency: np.ndarray | int) -> np.ndarray:
    """Return the smallest possible token for a shingle with the given document frequency."""
    level = np.minimum(_LEVELS_PER_DOUBLING * np.log2(frequency), 127)
    return level.astype(np.uint64) << np.uint64(_HASH_BITS)


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_shingles``, ``set_key`` and sorted shared ``tokens``.

    ``set_key`` is null if the document shares too few shingles to meet the Jaccard ``threshold`` with any other.
    Documents with the same key meet it with each other and have identical similarity to all other documents. At least
    one document per key has non-null ``tokens``.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The range implies the top eight bits of a hash, which makes room for the document index.
    range_bits = max(8, (text_bytes // _TEXT_BYTES_PER_RANGE).bit_length())

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ragged.rebatch(batches, "text", _BLOCK_BYTES)
        blocks = (
            chunk.slice(start, _MULTIPLE_FLAG - 1)
            for chunk in chunks
            for start in range(0, len(chunk), _MULTIPLE_FLAG - 1)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 24):
            yield from _build_messages(block_id, block, width, range_bits)

    def assign_tokens(messages: pa.Table) -> pa.Table:
        return _assign_range_tokens(messages, range_bits)

    def build_sets(messages: pa.Table) -> pa.Table:
        return _build_block_sets(messages, threshold)

    # Sort so that a retried task produces the same blocks.
    requests = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    responses = requests.groupBy("range").applyInArrow(
        assign_tokens, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return responses.groupBy("block").applyInArrow(
        build_sets, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in ascending order, deduplicated per text, and the text index of each."""
    hashes, doc_idx = _hash_shingles(*_hash_words(texts), width)
    order = np.argsort(hashes, kind="stable")
    hashes, doc_idx = hashes[order], doc_idx[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return hashes[is_first], doc_idx[is_first]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of the texts within it."""
    data, offsets = ragged.flatten(ragged.wrap_values(b"", pc.ascii_lower(texts), b" "))
    is_space = (data == ragged.SPACE) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    words = pc.dictionary_encode(
        ragged.to_binary_array(
            data[~is_space], ragged.lengths_to_offsets(ends - starts)
        )
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    return word_hashes[words.indices.to_numpy()], np.searchsorted(starts, offsets)


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle, in word order."""
    # Zero-pad each text so that shingles never span two texts and a short text still yields one shingle.
    lengths = np.diff(offsets)
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(doc_idx)) + doc_idx * (width - 1)
    padded = np.zeros(len(doc_idx) + len(lengths) * (width - 1), np.uint64)
    padded[positions] = word_hashes
    is_start = np.arange(len(doc_idx)) < np.repeat(
        offsets[:-1] + np.maximum(lengths - width + 1, 1), lengths
    )
    positions = positions[is_start]
    doc_idx = doc_idx[is_start]
    hashes = np.zeros(len(positions), np.uint64)
    for step in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + padded[positions + step]
    return ragged.splitmix64(hashes) >> np.uint64(64 - _HASH_BITS), doc_idx


def _build_messages(
    block_id: int, block: pa.RecordBatch, width: int, range_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's metadata row, then one row for each hash range in which it has shingles."""
    hashes, doc_idx = hash_shingles(block["text"], width)
    first_idx = np.flatnonzero(np.diff(hashes.view(np.int64), prepend=-1))
    counts = np.diff(first_idx, append=len(hashes))
    metadata = record_batch(
        _DOCUMENT_SCHEMA,
        block["doc_id"],
        block["text_hash"],
        np.bincount(doc_idx, minlength=len(block)),
    )
    documents = pa.ListArray.from_arrays([0, len(block)], metadata.to_struct_array())
    postings = doc_idx[np.repeat(counts > 1, counts)].astype(np.uint16).tobytes()
    yield record_batch(
        _MESSAGE_SCHEMA, [-1 - block_id], [block_id], [None], [postings], documents
    )

    packed = hashes[first_idx] << np.uint64(16) | np.where(
        counts > 1, _MULTIPLE_FLAG | counts, doc_idx[first_idx]
    ).astype(np.uint64)
    range_ids = hashes[first_idx].view(np.int64) >> (_HASH_BITS - range_bits)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    shingles = ragged.to_binary_array(packed, np.append(starts, len(packed)))
    nulls = pa.nulls(len(starts))
    yield record_batch(
        _MESSAGE_SCHEMA,
        range_ids[starts],
        np.full(len(starts), block_id),
        shingles,
        nulls,
        nulls,
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.flatten(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _assign_range_tokens(messages: pa.Table, range_bits: int) -> pa.Table:
    """Compute document frequencies for one hash range and return the tokens of each block's shared shingles."""
    range_id = messages["range"][0].as_py()
    if range_id < 0:
        return messages
    packed, offsets = _unpack(messages["shingles"], np.uint64)
    doc_refs = packed.astype(np.uint16)
    first_byte = range_id >> (range_bits - 8)
    hashes = np.uint64(first_byte << (_HASH_BITS - 8)) | (packed >> np.uint64(16))
    _, shingle_idx = np.unique(hashes, return_inverse=True)
    frequency = np.bincount(
        shingle_idx, np.where(doc_refs >= _MULTIPLE_FLAG, doc_refs - _MULTIPLE_FLAG, 1)
    )[shingle_idx]

    is_shared = frequency > 1
    offsets = ragged.lengths_to_offsets(is_shared)[offsets]
    tokens = ragged.to_binary_array(
        min_token_for_frequency(frequency[is_shared]) | hashes[is_shared], offsets
    )
    keys = (messages[name].combine_chunks() for name in ("range", "block"))
    responses = record_batch(
        _MESSAGE_SCHEMA,
        *keys,
        tokens,
        ragged.to_binary_array(doc_refs[is_shared], offsets),
        pa.nulls(len(messages))
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _build_block_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the shingle set of each document in a block from the tokens returned by the hash ranges."""
    metadata = messages.filter(pc.field("range") < 0)
    responses = messages.filter(pc.field("range") >= 0)
    doc_ids, text_hashes, sizes = metadata["documents"][0].values.flatten()
    (tokens, _), (doc_refs, _) = _unpack(responses["shingles"], np.uint64), _unpack(
        responses["holders"], np.uint16
    )
    is_single_doc = doc_refs < _MULTIPLE_FLAG
    multi_doc_idx = np.flatnonzero(doc_refs >= _MULTIPLE_FLAG)
    multi_doc_idx = multi_doc_idx[
        np.argsort(tokens[multi_doc_idx] << np.uint64(64 - _HASH_BITS))
    ]
    tokens = np.concatenate(
        [
            tokens[is_single_doc],
            np.repeat(tokens[multi_doc_idx], doc_refs[multi_doc_idx] - _MULTIPLE_FLAG),
        ]
    )
    doc_refs = np.concatenate(
        [doc_refs[is_single_doc], _unpack(metadata["holders"], np.uint16)[0]]
    )
    ends = np.cumsum(np.bincount(doc_refs, minlength=len(sizes)))
    tokens_by_doc = np.split(tokens[np.argsort(doc_refs, kind="stable")], ends[:-1])

    keys = [None] * len(sizes)
    sets = [None] * len(sizes)
    seen = set()
    for doc_idx, (size, shared_tokens) in enumerate(
        zip(sizes.to_pylist(), tokens_by_doc)
    ):
        if size and len(shared_tokens) >= threshold * size:
            token_bytes = np.sort(shared_tokens).tobytes()
            can_share_key = len(shared_tokens) >= threshold * (
                2 * size - len(shared_tokens)
            )
            key_prefix = (
                (size, 0, 0)
                if can_share_key
                else (size, metadata["range"][0].as_py(), doc_idx)
            )
            keys[doc_idx] = xxhash.xxh3_128_digest(
                np.array(key_prefix).tobytes() + token_bytes
            )
            sets[doc_idx] = None if keys[doc_idx] in seen else token_bytes
            seen.add(keys[doc_idx])
    return pa.table(
        record_batch(_SHINGLE_SET_SCHEMA, doc_ids, text_hashes, sizes, keys, sets)
    )
