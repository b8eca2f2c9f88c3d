"""SentencePiece BPE encoding and decoding. Neither requires a shuffle.

Each task splits its texts into words, applies vectorised `MergeTable` merges to the distinct words, and gathers the ids
per text. Decoding is a single gather of the token bytes. The sentencepiece library is only used to load the model.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import ragged
from blotter.llm.frames import add_columns, text_or_empty
from blotter.llm.merges import TOMBSTONE, MergeTable, pair_keys
from blotter.llm.vocabulary import SPACE_MARK, PieceVocabulary, read_piece_vocabulary

_CODE_POINTS = 0x110000
# Encodes to different ids under any normalisation, trimming or model type that the codec does not support.
_PROBE_TEXT = (
    "  The \ufb01rst \uff21BC,  misunderstandings\tand cafe\u0301 thereabouts 2024 "
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    df: DataFrame,
    model_file: str,
    text_col: str = "text",
    ids_col: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text into ``ids_col``, matching the sentencepiece library's output with BOS and EOS ids.

    The ids are an integer array or, if ``packed``, a binary of little-endian uint32 values. A null or empty text yields
    only BOS and EOS. All rows are preserved, including duplicates; an existing ``ids_col`` column is replaced.
    """
    codec = load_codec(model_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = codec.encode(texts)
        data, offsets = ragged.flatten(encoded)
        return [
            (
                encoded
                if packed
                else pa.LargeListArray.from_arrays(offsets // 4, data.view("<i4"))
            )
        ]

    output_schema = pa.schema(
        {ids_col: pa.binary() if packed else pa.list_(pa.int32())}
    )
    return add_columns(
        df, text_or_empty(text_col), output_schema, encode_batch, slice_size=2 << 20
    )


def decode(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Decode ``ids_col`` (arrays or packed, see `encode`) into ``text_col``, matching the sentencepiece library.

    Null or empty input yields an empty string, and null elements are skipped. Each byte token that is not part of a
    valid UTF-8 character decodes to U+FFFD. An out-of-vocabulary id raises an error. All rows are preserved; an
    existing ``text_col`` column is replaced.
    """
    codec = load_codec(model_file)

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(values.type):
            offsets = ragged.lengths_to_offsets(
                pc.list_value_length(values).fill_null(0).to_numpy()
            )
            return [
                codec.decode(
                    values.flatten().fill_null(codec.begin_id).to_numpy(), offsets
                )
            ]
        data, offsets = ragged.flatten(values)
        return [codec.decode(data.view("<u4"), offsets // 4)]

    return add_columns(
        df,
        F.col(ids_col),
        pa.schema({text_col: pa.string()}),
        decode_batch,
        slice_size=1 << 20,
    )


def load_codec(model_file: str) -> "PieceCodec":
    """Load the codec for a BPE model with byte fallback and no normalisation. Raise ValueError for other models."""
    codec = PieceCodec(read_piece_vocabulary(model_file))
    expected = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        _PROBE_TEXT, add_bos=True, add_eos=True
    )
    if codec.encode(pa.array([_PROBE_TEXT]))[0].as_py() != _pack_ids(expected):
        raise ValueError(f"{model_file} is not a BPE model without normalisation")
    return codec


def _pack_ids(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class PieceCodec:
    """Vectorised encoder and decoder for one SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary (OOV) character, the vocabulary size plus its code point.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        pieces = vocabulary.pieces
        self.size = len(vocabulary.surfaces)
        self.begin_id = vocabulary.begin_id
        self.end_id = vocabulary.end_id
        self.surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.is_byte = np.isin(np.arange(self.size), self.byte_ids)
        self.opens_word = np.isin(
            np.arange(self.size), [pieces[piece] for piece in pieces if piece[0] == " "]
        )
        self.characters = {
            ord(piece): pieces[piece] for piece in pieces if len(piece) == 1
        }
        self.characters[ord(SPACE_MARK)] = pieces[" "]

        symbol_ids = {
            char: self.size + ord(char) for piece in pieces for char in piece
        } | pieces
        # Equal scores share a rank, so ties are broken by position.
        ranks = np.unique(-np.array(vocabulary.scores), return_inverse=True)[1].tolist()
        merges = {
            (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): (
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self.merges = MergeTable(merges)
        bigrams = {
            symbol_ids[left] << 32 | symbol_ids[right]
            for piece in pieces
            for left, right in zip(piece, piece[1:])
        }
        self.neighbours = pd.Index(sorted(bigrams))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        prefixed = pc.if_else(
            pc.equal(pc.binary_length(texts), 0), None, ragged.wrap_values(b" ", texts)
        )
        words = ragged.split_before_spaces(prefixed)
        ids = words.concatenate(
            self._encode_words(words.distinct.cast(pa.large_string()))
        )
        return ragged.wrap_values(_pack_ids(self.begin_id), ids, _pack_ids(self.end_id))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        symbol_lookup = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        symbol_lookup[list(self.characters)] = list(self.characters.values())
        symbols = symbol_lookup[
            np.frombuffer(
                ragged.flatten(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
        ]
        offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())

        # Characters that are not adjacent in any piece never merge. Splitting there segments scripts without spaces.
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self.neighbours.get_indexer(pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_start[offsets] = True
        symbols = self.merges.merge(symbols, np.diff(np.flatnonzero(is_start)))
        is_live = symbols != TOMBSTONE
        return self._spell(
            symbols[is_live], ragged.lengths_to_offsets(is_live)[offsets]
        )

    def _spell(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Convert each word's symbols to packed token ids, using byte fallback for OOV characters."""
        is_oov = symbols >= self.size
        oov_symbols, indices = np.unique(symbols[is_oov], return_inverse=True)
        symbols[is_oov] = self.size + indices
        fallbacks = [
            _pack_ids(self.byte_ids[list(chr(symbol - self.size).encode())])
            for symbol in oov_symbols
        ]
        vocab_ids = ragged.to_binary_array(
            np.arange(self.size, dtype="<u4"), np.arange(self.size + 1)
        )
        return ragged.gather(
            pa.concat_arrays([vocab_ids, pa.array(fallbacks, pa.large_binary())]),
            symbols,
            offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ``ids`` delimited by ``offsets``."""
        data, starts = ragged.flatten(self._read_tokens(ids, offsets))
        text_offsets = starts[offsets]
        # Strip the space that the encoder prepended. It is the first byte of the first non-empty token.
        first_bytes = text_offsets[:-1][np.diff(text_offsets) > 0]
        prefix_idx = first_bytes[
            self.opens_word[ids[np.searchsorted(starts, first_bytes, "right") - 1]]
        ]
        return ragged.to_binary_array(
            np.delete(data, prefix_idx),
            text_offsets - np.searchsorted(prefix_idx, text_offsets),
        )

    def _read_tokens(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each token's bytes. Consecutive byte tokens are decoded together and assigned to the first one."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"token ids must lie between 0 and {self.size - 1}")
        byte_idx = np.flatnonzero(self.is_byte[ids])
        run_starts = np.flatnonzero(
            (np.diff(byte_idx, prepend=-2) > 1) | np.isin(byte_idx, offsets)
        )
        runs = pc.dictionary_encode(
            ragged.gather(
                self.surfaces, ids[byte_idx], np.append(run_starts, len(byte_idx))
            )
        )
        texts = [
            _ESCAPED_BYTE.sub("\ufffd", run.as_py().decode(errors="surrogateescape"))
            for run in runs.dictionary
        ]
        indices = ids.astype(np.int32)
        indices[byte_idx] = self.begin_id
        indices[byte_idx[run_starts]] = self.size + runs.indices.to_numpy()
        return pa.concat_arrays(
            [self.surfaces, pa.array(texts, pa.large_binary())]
        ).take(indices)
