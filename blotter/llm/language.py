"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language has a probability for every piece in a fixed, published vocabulary. A word's likelihood is the product of
its piece probabilities, summed over all segmentations with the forward algorithm. The probabilities are learned from
labelled texts by expectation maximisation (EM); the vocabulary is never modified.

Texts are normalised to lower-cased runs of letters, so digits, punctuation and case have no effect. A uniform
distribution over the pieces represents languages not seen in training, so texts in those languages score near 0.

The posterior of the top language is close to 1 for any long text, even a multilingual one. The score is therefore that
posterior multiplied by the fraction of the text whose words are plausible in that language.
"""

import json
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged
from blotter.llm.frames import add_columns, record_batch, text_or_empty, unit_hash
from blotter.llm.vocabulary import read_piece_vocabulary
from blotter.scratch import materialize
from blotter.sources import files

UNDETERMINED = "und"
LETTER = r"\p{L}"
# The model is shipped to every task and takes 0.25 MB per language. Training on more labels raises an error.
MAX_LANGUAGES = 500

# Longer runs of letters are split into several words. Together with a per-byte scale factor that offsets small
# probabilities, this keeps each word's sums within the range of a double without working in log space.
WORD_BYTES = 72
_SCALE_PER_BYTE = 2.0**11
# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01
# Prior odds that a text is in none of the known languages.
_UNKNOWN_ODDS = 0.001
# A word is foreign to a language if it is this many times more likely in another.
_FOREIGN_WORD_ODDS = 100
# Size in bytes of the batch of words in each lattice.
_LATTICE_BYTES = 1 << 19

_WORD_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "word": pa.binary(), "count": pa.float64()}
)
_PIECE_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "piece": pa.int32(), "count": pa.float64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


class PieceTrie:
    """Trie of vocabulary pieces. Includes all single bytes so that every word can be segmented."""

    def __init__(self, pieces: set[bytes]):
        all_pieces = sorted(pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {piece[:end] for piece in all_pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {
            b"": -1
        }
        self.spellings = pa.array(all_pieces)
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        # A node's id is the index of its incoming edge.
        self.edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in all_pieces]] = np.arange(
            len(all_pieces)
        )

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Transpose ``probabilities`` to one row per language and scale them for use in a `Lattice`."""
        return np.ascontiguousarray(probabilities.T * _SCALE_PER_BYTE**self.sizes)


class Lattice:
    """Segmentation lattice for a batch of words. Each piece occurrence is an arc between two positions in a word."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = ragged.flatten(words)
        self.lengths = np.diff(offsets)
        # Store the n-th positions of all words contiguously, longest word first, so each step accesses memory in order.
        order = np.argsort(-self.lengths, kind="stable")
        column_sizes = np.cumsum(np.bincount(self.lengths)[::-1])[::-1]
        column_starts = ragged.lengths_to_offsets(column_sizes)
        self.positions = column_starts[-1]
        self.first = np.argsort(order)
        self.last = column_starts[self.lengths] + self.first

        # Arcs are (source, target, piece). Each group shares a start position and has at most one arc per word.
        self.arcs = []
        byte_columns = [
            data[offsets[order[:count]] + pos]
            for pos, count in enumerate(column_sizes[1:])
        ]
        for start, start_bytes in enumerate(byte_columns):
            word = np.arange(len(start_bytes))
            node = np.full(len(start_bytes), -1)
            for end in range(start, len(byte_columns)):
                num_active = np.searchsorted(word, len(byte_columns[end]))
                if not num_active:
                    break
                node = trie.edges.get_indexer(
                    node[:num_active] * 256 + byte_columns[end][word[:num_active]]
                )
                word = word[:num_active][node >= 0]
                node = node[node >= 0]
                piece = trie.piece_at[node]
                matched = word[piece >= 0]
                self.arcs.append(
                    (
                        column_starts[start] + matched,
                        column_starts[end + 1] + matched,
                        piece[piece >= 0],
                    )
                )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.positions)
        sums[self.first] = 1
        for source, target, piece in self.arcs:
            sums[target] += sums[source] * weights[piece]
        return sums

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under one language's ``weights``, marginalised over segmentations."""
        return np.log(self._forward(weights)[self.last]) - self.lengths * np.log(
            _SCALE_PER_BYTE
        )

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._forward(weights)
        backward = np.zeros(self.positions)
        counts = np.zeros(len(weights))
        backward[self.last] = word_counts / forward[self.last]
        for source, target, piece in reversed(self.arcs):
            arc_backward = backward[target] * weights[piece]
            backward[source] += arc_backward
            np.add.at(counts, piece, forward[source] * arc_backward)
        return counts


class LanguageModel(NamedTuple):
    """Model returned by `train`. ``probabilities`` has one row per piece and one column per language."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood and the fraction of its word bytes that are plausible in each language.

        Both arrays have one row per text and one column per language, plus a final column for an unknown language.
        """
        chunks, words = _split_words(texts)
        num_pieces = len(self.probabilities)
        weights = self.trie.weights(
            np.column_stack([self.probabilities, np.full(num_pieces, 1 / num_pieces)])
        )
        log_probs = np.zeros((len(words.distinct), len(weights)))
        for word_slice in ragged.slices_by_size(words.distinct, _LATTICE_BYTES):
            lattice = Lattice(self.trie, words.distinct[word_slice])
            log_probs[word_slice] = np.column_stack(
                [lattice.log_likelihoods(lang_weights) for lang_weights in weights]
            )
            del lattice
        sizes = pc.binary_length(words.distinct).to_numpy()[:, None]
        is_plausible = log_probs >= log_probs.max(axis=1, keepdims=True) - np.log(
            _FOREIGN_WORD_ODDS
        )
        totals = chunks.total(
            words.total(np.hstack([log_probs, is_plausible * sizes, sizes]))
        )
        return totals[:, : len(weights)], totals[:, len(weights) : -1] / np.maximum(
            totals[:, -1:], 1
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely known language and its score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_likelihoods, plausible_fractions = self.measure(texts)
        log_joint = log_likelihoods + np.log([*self.priors, _UNKNOWN_ODDS])
        best = log_joint[:, :-1].argmax(axis=1)
        scores = (
            np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))
            * plausible_fractions
        )
        has_letters = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = np.where(has_letters, np.array(self.languages)[best], UNDETERMINED)
        return labels, scores[np.arange(len(texts)), best] * has_letters


def _split_words(texts: pa.Array) -> tuple[ragged.Words, ragged.Words]:
    """Split ``texts`` into space-delimited chunks, then the distinct chunks into space-prefixed words. Return both."""
    chunks = ragged.split_before_spaces(texts)
    lower = pc.utf8_lower(chunks.distinct.cast(pa.large_string()))
    data, offsets = ragged.flatten(
        ragged.wrap_values(b" ", pc.replace_substring_regex(lower, r"[^\pL\pM ]+", " "))
    )
    is_space = data == ragged.SPACE
    keep_mask = ~(is_space & np.append(is_space[1:], True))
    data = data[keep_mask]
    offsets = ragged.lengths_to_offsets(keep_mask)[offsets]

    starts = np.append(np.flatnonzero(data == ragged.SPACE), len(data))
    long_runs = np.flatnonzero(np.diff(starts) > WORD_BYTES)
    extra_starts = [
        np.arange(starts[run], starts[run + 1], WORD_BYTES) for run in long_runs
    ]
    return chunks, ragged.split_words_at(
        data, offsets, np.concatenate([starts, *extra_starts])
    )


def train(
    labelled_df: DataFrame,
    model_file: str,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each ``label`` over the vocabulary of a SentencePiece model.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages. Each language is
    fitted on a sample of about ``texts_per_language`` whole texts, or all of them if it has fewer. Texts are sampled
    by hash and deduplicated. Priors are computed before sampling and deduplication.
    """
    trie = PieceTrie(
        {piece.encode() for piece in read_piece_vocabulary(model_file).pieces}
    )
    df = labelled_df.select(
        F.col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    df = df.where(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
    label_stats = df.groupBy("label").agg(F.count("*"), F.approx_count_distinct("text"))
    label_stats = sorted(label_stats.take(MAX_LANGUAGES + 1))
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    probabilities = np.full((len(trie.sizes), len(label_stats)), 1 / len(trie.sizes))
    if not label_stats:
        return LanguageModel(trie, [], np.empty(0), probabilities)

    languages, row_counts, distinct_counts = map(list, zip(*label_stats))
    df = df.select(
        (F.array_position(F.lit(languages), F.col("label")) - 1)
        .cast("int")
        .alias("language"),
        "text",
    )
    sample_fractions = F.lit(
        [texts_per_language / max(count, 1) for count in distinct_counts]
    )
    sample_df = df.where(
        unit_hash("text") < sample_fractions[F.col("language")]
    ).distinct()
    counts_df = sample_df.mapInArrow(
        _count_words, from_arrow_schema(_WORD_COUNT_SCHEMA)
    )
    words_df = materialize(
        counts_df.groupBy("language", "word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    for _ in range(iterations):
        probabilities = _run_em_step(words_df, trie, probabilities)
    return LanguageModel(
        trie, languages, np.array(row_counts) / sum(row_counts), probabilities
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    batch = batch.sort_by("language")
    languages, starts = np.unique(batch["language"], return_index=True)
    return zip(
        languages.tolist(),
        (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.iter_releasing_memory(batches):
        for language, lang_batch in _split_by_language(batch):
            for text_slice in ragged.slices_by_size(lang_batch["text"], 4 << 20):
                chunks, words = _split_words(lang_batch["text"][text_slice])
                counts = np.bincount(
                    words.index,
                    np.repeat(np.bincount(chunks.index), np.diff(words.offsets)),
                )
                yield record_batch(
                    _WORD_COUNT_SCHEMA,
                    np.full(len(counts), language),
                    words.distinct,
                    counts,
                )


def _run_em_step(
    words_df: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one count per piece and language to the driver."""
    weights = trie.weights(probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(weights)
        for batch in batches:
            for language, lang_batch in _split_by_language(batch):
                lattice = Lattice(trie, lang_batch["word"])
                totals[language] += lattice.expected_counts(
                    weights[language], lang_batch["count"].to_numpy()
                )
        yield record_batch(
            _PIECE_COUNT_SCHEMA, *np.nonzero(totals), totals[totals != 0]
        )

    counts_df = (
        words_df.mapInArrow(run_e_step, from_arrow_schema(_PIECE_COUNT_SCHEMA))
        .groupBy("piece", "language")
        .sum("count")
    )
    piece, language, count = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros_like(probabilities)
    counts[piece, language] = count
    return (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / len(counts)


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save ``model`` to a new directory. ``priors.json`` is written last so that a partial write cannot be loaded."""
    num_pieces, num_languages = model.probabilities.shape
    piece_probs = pa.ListArray.from_arrays(
        np.arange(num_pieces + 1) * num_languages, model.probabilities.ravel()
    )
    pieces_df = spark.createDataFrame(
        pa.table({"piece": model.trie.spellings, "probabilities": piece_probs})
    )
    pieces_df.write.parquet(f"{path}/pieces")
    files.create_text(
        spark,
        f"{path}/priors.json",
        json.dumps(dict(zip(model.languages, model.priors.tolist()))),
    )


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_model`, for use on unlabelled corpora. No tokenizer file is required."""
    priors = json.loads(files.read_text(spark, f"{path}/priors.json"))
    table = spark.read.parquet(f"{path}/pieces").toArrow().sort_by("piece")
    probabilities = (
        pc.list_flatten(table["probabilities"])
        .to_numpy()
        .reshape(len(table), len(priors))
    )
    trie = PieceTrie(set(table["piece"].to_pylist()))
    return LanguageModel(
        trie, list(priors), np.array(list(priors.values())), probabilities
    )


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and a ``score`` from 0 to 1, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken alphabetically. All rows are preserved; existing columns with the output names are overwritten.
    """
    return add_columns(df, text_or_empty(text), _PREDICTION_SCHEMA, model.predict)
