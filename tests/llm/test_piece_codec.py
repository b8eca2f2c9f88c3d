import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import piece_codec, ragged
from blotter.llm.queries import piece_round_trip, read_table
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(
        model_file=piece_model, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec(piece_model):
    return piece_codec.load_codec(piece_model)


def encode_texts(codec, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\r=-.aelt*é"), max_size=8))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert encode_texts(codec, texts) == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_all_pieces_and_repetitions(codec, library):
    texts = [
        library.id_to_piece(piece_id) * repeats
        for piece_id in range(32_000)
        for repeats in (1, 3)
    ]
    assert encode_texts(codec, texts) == library.encode(texts)


def test_encodes_long_texts_and_words_without_truncation(codec, library):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 200_000),
        "x" * 200_001,
        "".join(rng.choices("acgt", k=50_000)),
        " " * 50_003 + "a",
    ]
    assert encode_texts(codec, texts) == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 280)
            | st.sampled_from([1, 2, 35, 172, 198, 28705])
        )
    )
)
def test_decode_matches_sentencepiece(codec, library, sequences):
    ids = np.array(
        [piece_id for sequence in sequences for piece_id in sequence], np.int32
    )
    texts = codec.decode(
        ids, ragged.lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert texts.cast(pa.string()).to_pylist() == [
        library.decode(sequence) for sequence in sequences
    ]


@pytest.mark.parametrize("piece_id", [-1, 32_000])
def test_decode_rejects_out_of_range_id(codec, piece_id):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(np.array([piece_id]), np.array([0, 1]))


def test_handles_edge_cases_duplicates_and_column_collisions(
    spark, piece_model, library
):
    texts = EDGE_CASE_TEXTS * 2
    docs_df = make_numbered_documents(texts).withColumns(
        {"IDS": F.lit("old"), "decoded": F.lit(1), "a.b": F.lit(None).cast("int")}
    )
    result_df = piece_codec.decode(
        piece_codec.encode(docs_df, piece_model), piece_model
    )
    assert result_df.columns == ["doc_id", "text", "ids", "decoded", "a.b"]
    expected = [
        (text, ids := library.encode(text or ""), library.decode(ids)) for text in texts
    ]
    assert to_multiset(result_df.select("text", "ids", "decoded")) == to_multiset(
        expected
    )


def test_decode_skips_null_ids(spark, piece_model):
    ids_df = make_df("ids array<bigint>", (None,), ([],), ([None, 272, None, 272],))
    assert sorted(
        row.decoded for row in piece_codec.decode(ids_df, piece_model).collect()
    ) == ["", "", "the the"]


def test_handles_empty_input(spark, piece_model):
    assert not piece_codec.decode(
        piece_codec.encode(make_documents_df(), piece_model), piece_model
    ).collect()


def test_round_trip_matches_sentencepiece_on_sample_data(spark, samples, library):
    expected = []
    for row in read_table(spark, samples, "documents").collect():
        ids = library.encode(row.text)
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (np.array(ids, "<u4"), library.decode(ids).encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(piece_round_trip(spark, samples)) == to_multiset(expected)
