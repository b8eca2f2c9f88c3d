"""Fast byte-level BPE encoding that produces the same token IDs as the tokenizers library.

Each distinct word in a batch is tokenized once. Words of plain letters, which the pre-tokenizer would not split
further, are encoded with the model's merge table in vectorized passes. All other words fall back to the library.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm import ragged
from blotter.llm.merges import TOMBSTONE, MergeTable

# Latin and Cyrillic letters that are classified consistently across Unicode versions.
_PLAIN_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
# Vocabularies map these bytes to the same code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MERGE_BATCH_BYTES = 1 << 17
_WORDS_PER_CALL = 500


class ByteBpe:
    """A serializable tokenizer for Spark tasks. The model must pre-tokenize with only the standard byte-level regex."""

    def __init__(self, model_file: str):
        self._definition = Path(model_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_standard_bpe(config):
            raise ValueError(f"{model_file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(merge_pairs)
            }
        )
        extra_code_points = iter(range(256, 512))
        byte_chars = (
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        byte_lengths = {token_id: len(token) for token, token_id in vocab.items()}
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [
                byte_lengths.get(token_id, 0)
                for token_id in range(max(byte_lengths) + 1)
            ],
            np.int32,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 token IDs, without adding special tokens."""
        words = _split_words(texts)
        is_plain = pc.match_substring_regex(
            words.distinct.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(False)
        order = np.argsort(~is_plain, kind="stable")
        num_plain = np.count_nonzero(is_plain)
        distinct = words.distinct.take(order)
        id_batches = [
            self._merge(distinct[batch])
            for batch in ragged.slices_by_size(distinct[:num_plain], _MERGE_BATCH_BYTES)
        ]
        id_batches += [
            self._ask(distinct.slice(start, _WORDS_PER_CALL))
            for start in range(num_plain, len(order), _WORDS_PER_CALL)
        ]
        token_ids = np.concatenate([np.empty(0, np.int32), *id_batches]).astype("<u4")
        # Tokens cover each word's bytes exactly, so word boundaries can be recovered from token lengths.
        offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[token_ids]),
            ragged.flatten(distinct)[1],
        )
        return words.concatenate(
            ragged.to_binary_array(token_ids, offsets).take(np.argsort(order))
        )

    def _merge(self, words: pa.Array) -> np.ndarray:
        data, offsets = ragged.flatten(words)
        symbols = self._merges.merge(self._byte_ids[data], np.diff(offsets))
        return symbols[symbols != TOMBSTONE]

    def _ask(self, words: pa.Array) -> np.ndarray:
        word_list = words.cast(pa.large_string()).to_numpy(False).tolist()
        [encoding] = self._library.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _is_standard_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [config[step] for step in ("normalizer", "truncation", "padding")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["content"].isalpha(),
            set(token["content"]) & set(" \n.,"),
        ]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    return bool(is_standard) and model["type"] == "BPE" and not any(unsupported)


def _split_words(texts: pa.Array) -> ragged.Words:
    """Split only where the standard regex is guaranteed to split. Finer splits yield more duplicate words."""
    data, offsets = ragged.flatten(texts)

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (data[positions] | 0x20) - np.uint8(ord("a")) < 26

    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    space_idx, newline_idx = (
        ragged.find_after_visible_char(data[:-1], whitespace) for whitespace in b" \n"
    )
    boundaries = [
        space_idx,
        newline_idx,
        newline_idx[is_letter(newline_idx + 1)] + 1,
        punct_idx[is_letter(punct_idx - 1)],
    ]
    return ragged.split_words_at(data, offsets, np.concatenate(boundaries))
