"""Ragged array helpers that store a batch of texts as a flat NumPy buffer with offsets and split it into words."""

import gc
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the element ``offsets`` into one binary value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather(values: pa.Array, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Take the binary ``values`` at ``indices`` and concatenate them within each segment delimited by ``offsets``."""
    data, starts = flatten(values.take(indices))
    return to_binary_array(data, starts[offsets])


def wrap_values(prefix: bytes, values: pa.Array, suffix: bytes = b"") -> pa.Array:
    """Add ``prefix`` and ``suffix`` to every value, preserving nulls."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix, values.cast(pa.large_binary()), suffix, separator
    )


def slices_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Slice a string, binary or list array into about ``target_size`` bytes or elements each, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield ``batches``, releasing unused memory to the OS between them so that a reused worker does not retain it."""
    gc.collect()
    # Arrow's default allocator retains tens of megabytes even after a release, and NumPy cannot reuse that memory.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        yield batch
        # Some Arrow functions use the default allocator regardless of the configured pool.
        for backend in pa.supported_memory_backends():
            getattr(pa, f"{backend}_memory_pool")().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` with `slices_by_size` on ``column``, so task memory does not depend on the input batch size."""
    return (
        batch[part]
        for batch in iter_releasing_memory(batches)
        for part in slices_by_size(batch[column], target_size)
    )


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, so that expensive work runs once per distinct word."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def concatenate(self, word_values: pa.Array) -> pa.Array:
        """Concatenate the binary ``word_values`` of the words in each text."""
        return gather(word_values, self.index, self.offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the ``word_values`` rows of the words in each text."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, word_values.shape[1]))
        for column, values in enumerate(np.ascontiguousarray(word_values.T)):
            sums[non_empty, column] = np.add.reduceat(
                values[self.index], self.offsets[non_empty]
            )
        return sums


def split_words_at(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> Words:
    """Split flattened texts into words at ``boundaries``, the byte positions where a word starts inside a text."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = pc.dictionary_encode(to_binary_array(data, starts))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def find_after_visible_char(data: np.ndarray, byte: int) -> np.ndarray:
    """Return the positions where ``byte`` follows a visible one- or two-byte UTF-8 character."""
    positions = np.flatnonzero(data[2:] == byte) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    return positions[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts before each space that follows a visible character, preserving all bytes.

    Subword tokenizers attach a space to the following word, so no token spans such a boundary.
    """
    data, offsets = flatten(texts)
    return split_words_at(data, offsets, find_after_visible_char(data, SPACE))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
