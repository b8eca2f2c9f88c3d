import random

import corpus_pipeline
from tests.builders import make_df, write_parquet_file
from tests.comparison import to_multiset
from tests.llm.corpus import apply_random_edits, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_filter_expected_rows_and_preserve_schema(spark, tmp_path):
    rng = random.Random(15)
    text_a, text_b, text_c, text_d, text_e = (
        generate_text(rng, num_words) for num_words in (300, 300, 3_000, 40, 40)
    )
    other_lang_text = generate_text(rng, 80, "sch ung ei ch")
    texts = [
        (1, text_a),
        (2, text_a.upper()),
        (3, text_b),
        (4, apply_random_edits(rng, text_b, 3)),
        (5, text_c),
        (5, text_c),
        (5, text_d),
    ]
    texts += [(None, text_e), (6, None), (7, ""), (8, "12 + 34")]
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts]
    rows += [
        (9, other_lang_text, "bb", "web", 1),
        (9, other_lang_text.title(), None, "web", 1),
        (10, "καλημέρα " * 9, None, "web", 1),
    ]
    colliding_columns = "row int, score int, lang_pred int, identity int, text_hash int, kept int, `a.b` map<int, int>"
    docs_df = make_df(
        f"{SCHEMA}, {colliding_columns}", *((*row, *range(6), [(1, 2)]) for row in rows)
    )

    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 5, 5, None, 9, 9],
        [2, 3, 4, 5, 5, None, 9],
        [2, 3, 5, 5, None, 9],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes and to_multiset(
            docs_df
        ) <= to_multiset(input_df)
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            [(doc_id,) for doc_id in expected_ids]
        )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert to_multiset(chunks_df.filter("piece = 0").select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = make_df(
        SCHEMA,
        (1, "words", None, None, None),
        (2, "42", None, None, None),
        (3, None, None, None, None),
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_unknown_languages(spark, docs_df, "").collect()
    ] == [1]


def test_handles_empty_input(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", SCHEMA)
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_deduplicates_sample_data_and_retains_most_unique_texts(spark, test_data):
    texts_by_id = {
        row.doc_id: row.text
        for row in spark.read.parquet(
            str(test_data / "sf0.001/documents.parquet")
        ).collect()
    }
    retained_texts = [
        texts_by_id[row.doc_id]
        for row in corpus_pipeline.run(spark, str(test_data / "sf0.001"))
        .filter("piece = 0")
        .collect()
    ]
    assert (
        len(retained_texts)
        == len(set(retained_texts))
        >= 0.85 * len(set(texts_by_id.values()))
    )
