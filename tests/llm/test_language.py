import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import language
from blotter.llm.language import Lattice, PieceTrie
from blotter.llm.queries import document_languages, read_table
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The last uses a script that the vocabulary covers only through byte fallback.
SYLLABLES = {
    "aa": "th er in an on st",
    "bb": "sch ung ei ch er ü",
    "cc": "ко ли на ст ой",
    "dd": "ᚠ ᚢ ᚦ ᚨᚱ",
}
TRIE = PieceTrie({b"ab", b"ba", b"aba", b"bb", b"abab", b" a", b"bbbbb"})
PIECE_IDS = {
    piece: piece_id for piece_id, piece in enumerate(TRIE.spellings.to_pylist())
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefix_ends = [end for end in range(1, len(word) + 1) if word[:end] in PIECE_IDS]
    return (
        [
            [PIECE_IDS[word[:end]], *rest]
            for end in prefix_ends
            for rest in enumerate_segmentations(word[end:])
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rng = random.Random(4)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    invalid_rows = [(None, "xx"), ("123 !", "yy"), ("unlabelled", None)]
    return language.train(
        make_df(LABELLED_SCHEMA, *rows, *invalid_rows),
        piece_model,
        texts_per_language=15,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab c", min_size=1, max_size=10).map(str.encode), min_size=1, max_size=6
    )
)
def test_lattice_sums_over_all_segmentations(words):
    probabilities = np.random.default_rng(5).dirichlet(np.ones(len(PIECE_IDS)))
    weights = TRIE.weights(probabilities[:, None])[0]
    lattice = Lattice(TRIE, pa.array(words))
    likelihoods, counts = [], np.zeros(len(PIECE_IDS))
    for frequency, word in enumerate(words, 1):
        segmentations = [
            (pieces, math.prod(probabilities[pieces]))
            for pieces in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for pieces, probability in segmentations:
            np.add.at(counts, pieces, frequency * probability / likelihoods[-1])
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        weights, np.arange(1, len(words) + 1)
    ) == pytest.approx(counts)


def test_classifies_unseen_texts_regardless_of_case_and_punctuation(spark, model):
    rng = random.Random(6)
    rows = [
        (generate_text(rng, 6, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(25)
    ]
    rows += [(text.upper().replace(" ", "!! 42\n"), lang) for text, lang in rows]
    assert model.languages == list(SYLLABLES) and model.probabilities.sum(
        axis=0
    ) == pytest.approx(1)
    assert all(
        row.lang_pred == row.lang
        for row in language.identify(make_df(LABELLED_SCHEMA, *rows), model).collect()
    )


def test_unseen_language_scores_near_zero(model):
    rng = random.Random(16)
    _, scores = model.predict(
        pa.array(
            [
                generate_text(rng, 20, syllables)
                for syllables in ("κα λη με ρα", "xq zv wy", SYLLABLES["aa"])
            ]
        )
    )
    assert scores == pytest.approx([0, 0, 1], abs=0.001)


def test_mixed_text_score_equals_dominant_language_fraction(model):
    languages, scores = model.predict(pa.array([" thanston" * 70 + " schungei" * 30]))
    assert (languages[0], scores[0]) == ("aa", pytest.approx(0.7))


def test_prediction_uses_full_text(model):
    rng = random.Random(7)
    texts = [
        generate_text(rng, 30_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 90_000, SYLLABLES["bb"]),
        "ung" * 100_000,
    ]
    assert model.predict(pa.array(texts))[0].tolist() == ["bb", "bb"]


def test_scores_are_independent_of_batching(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched_scores = np.vstack(
        [np.hstack(model.measure(pa.array([text]))) for text in texts]
    )
    assert np.isfinite(unbatched_scores).all() and np.hstack(
        model.measure(pa.array(texts))
    ) == pytest.approx(unbatched_scores)


def test_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    docs_df = make_numbered_documents([*EDGE_CASE_TEXTS, "\u0301"] * 2).withColumns(
        {"score": F.lit("old"), "lang_pred": F.lit(1)}
    )
    predictions = language.identify(docs_df, model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically(spark, piece_model):
    tied_model = language.train(
        make_df(LABELLED_SCHEMA, ("same", "zz"), ("same", "mm")),
        piece_model,
        iterations=1,
    )
    assert language.identify(make_numbered_documents(["same"]), tied_model).first()[
        2:
    ] == ("mm", pytest.approx(0.5, abs=0.001))


def test_rejects_too_many_distinct_labels(spark, piece_model):
    with pytest.raises(ValueError, match="more than 500"):
        language.train(
            spark.range(501).selectExpr("'text' AS text", "id AS lang"), piece_model
        )


def test_handles_empty_input(spark, piece_model, model):
    assert not language.identify(make_documents_df(), model).collect()
    empty_model = language.train(make_df(LABELLED_SCHEMA), piece_model)
    assert to_multiset(
        language.identify(make_numbered_documents(["words"]), empty_model)
    ) == to_multiset([(0, "words", "und", 0.0)])


def test_classifies_held_out_samples_without_label_leakage(spark, samples, tmp_path):
    docs_df = read_table(spark, samples, "documents")
    true_labels = {
        row.doc_id: row.lang
        for row in docs_df.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    masked_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(list(true_labels)), "leak").otherwise(
            F.col("lang")
        ),
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert {
        row.doc_id for row in predictions if row.held_out
    } == true_labels.keys() and len(predictions) == docs_df.count()
    assert "leak" not in {row.lang_pred for row in predictions}
    assert Counter(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    )[True] >= 0.98 * len(true_labels)
