import gzip
import random

import numpy as np
import pytest

from blotter.llm import language, warc
from blotter.llm.cli import main
from blotter.llm.vocabulary import BYTE_BPE_MODEL, PIECE_MODEL, get_tokenizer_path
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import make_documents_df, make_numbered_documents, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture
def folders(tmp_path):
    """Return a generator of unused temporary paths."""
    return (str(tmp_path / f"folder{i}") for i in range(100))


@pytest.fixture
def run(spark, folders):
    """Return a function that runs a CLI command on a DataFrame or input path and returns the output path."""

    def run_command(command, source, *options, exit_code=0):
        if not isinstance(source, str):
            df, source = source, next(folders)
            df.write.parquet(source)
        output_path = next(folders)
        assert main([command, source, output_path, *options]) == exit_code
        return output_path

    return run_command


def test_archives_and_extracts_pages(spark, run):
    html = "<nav>Home</nav><article><h1>Tides</h1><p>Ebb &amp; flow.</p></article>"
    pages_df = make_df(
        "page_id bigint, url string, html string", (1, "https://a.example/tides", html)
    )
    records_df = warc.read_records(warc.read_index(spark, run("archive", pages_df)))
    assert [bytes(record.payload) for record in records_df.collect()] == [html.encode()]
    assert (
        spark.read.parquet(run("extract", pages_df)).first().text
        == "Tides\nEbb & flow."
    )


def test_reports_corrupt_archive(run, tmp_path, capsys):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    # Synthetic WARC record with a truncated payload.
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 90\r\n\r\nshort")
    )
    run("normalise", str(crawl_dir), exit_code=1)
    assert "damaged archives: 1" in capsys.readouterr().err


def test_saved_language_model_classifies_unlabelled_texts(spark, run):
    rng = random.Random(3)
    syllables_by_lang = {"aa": "th er in an", "bb": "ko ra mi zu"}
    labelled_df = make_df(
        LABELLED_SCHEMA,
        *(
            (generate_text(rng, 60, syllables), lang)
            for lang, syllables in syllables_by_lang.items()
            for _ in range(5)
        ),
    )
    model_path = run(
        "learn-languages", labelled_df, "--tokenizer", get_tokenizer_path(PIECE_MODEL)
    )
    docs_df = make_numbered_documents(
        [
            *(
                generate_text(rng, 30, syllables)
                for syllables in syllables_by_lang.values()
            ),
            None,
        ]
    )
    predictions_df = spark.read.parquet(
        run("identify-languages", docs_df, "--model", model_path)
    )
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        [(0, "aa"), (1, "bb"), (2, "und")]
    )


@pytest.mark.parametrize("languages", [[], ["aa", "bb"]])
def test_language_model_save_load_round_trip(spark, folders, languages):
    trie = language.PieceTrie({b" the", "é".encode()})
    rng = np.random.default_rng(0)
    model_path = next(folders)
    priors = rng.random(len(languages))
    probabilities = rng.random((len(trie.sizes), len(languages)))
    language.save_model(
        spark,
        language.LanguageModel(trie, languages, priors, probabilities),
        model_path,
    )
    loaded = language.load_model(spark, model_path)
    assert loaded.languages == languages and loaded.trie.spellings == trie.spellings
    assert np.array_equal(loaded.priors, priors) and np.array_equal(
        loaded.probabilities, probabilities
    )


def test_dedup_index_persists_across_runs_and_rerun_adds_no_entries(
    spark, run, folders
):
    index_path = next(folders)
    input_path = next(folders)
    make_documents_df((9, "Tide")).write.parquet(input_path)
    first_output_path = run("exact-copies", input_path, "--index", index_path)
    assert (
        main(["exact-copies", input_path, first_output_path, "--index", index_path])
        == 1
    )
    second_run_df = spark.read.parquet(
        run(
            "exact-copies",
            make_documents_df((2, "tide"), (3, "ebb")),
            "--index",
            index_path,
        )
    )
    assert to_multiset(
        second_run_df.select("doc_id", "keep_id", "group_size")
    ) == to_multiset([(2, 9, 2), (3, 3, 1)])


def test_finds_near_duplicate_texts_and_embeddings(spark, run):
    docs_df = make_numbered_documents(["a b c", "a b c d", "x y"])
    result_df = spark.read.parquet(
        run(
            "near-copies",
            docs_df,
            "--width",
            "1",
            "--threshold",
            "0.75",
            "--count-links",
        )
    )
    assert to_multiset(
        result_df.select("doc_id", "component_id", "n_links")
    ) == to_multiset([(0, 0, 1), (1, 0, 1), (2, 2, 0)])
    run("near-copies", docs_df, "--threshold", "2", exit_code=1)

    embeddings_df = make_df(
        "vec_id bigint, embedding array<double>",
        (1, [1.0, 0.0]),
        (2, [1.0, 0.01]),
        (3, [0.0, 1.0]),
    )
    result_df = spark.read.parquet(
        run("near-embeddings", embeddings_df, "--threshold", "0.99")
    )
    assert to_multiset(result_df.select("vec_id", "component_id")) == to_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_scan_licenses_encode_decode_and_pack_commands(spark, run):
    texts = ["Released under the MIT License.", "Ebb and flow"]
    tokenizer_args = ("--tokenizer", get_tokenizer_path(PIECE_MODEL))
    licenses_df = spark.read.parquet(
        run("scan-licenses", make_numbered_documents(texts))
    )
    assert to_multiset(licenses_df.select("doc_id", "license")) == to_multiset(
        [(0, "MIT"), (1, None)]
    )
    decoded_df = spark.read.parquet(
        run(
            "decode",
            run("encode", make_numbered_documents(texts), *tokenizer_args),
            *tokenizer_args,
        )
    )
    assert to_multiset(decoded_df.select("doc_id", "decoded")) == to_multiset(
        list(enumerate(texts))
    )
    [sequence] = spark.read.parquet(
        run(
            "pack",
            make_numbered_documents(texts),
            "--tokenizer",
            get_tokenizer_path(BYTE_BPE_MODEL),
        )
    ).take(2)
    assert sorted(sequence.doc_ids) == [0, 1]


def test_shards_preserve_source_mixture(spark, run):
    docs_df = make_df(
        "doc_id bigint, text string, source string",
        *((n, "text", f"source{n % 2}") for n in range(8)),
    )
    shards_df = spark.read.parquet(run("shard", docs_df, "--shards", "2"))
    assert {
        row["count"] for row in shards_df.groupBy("shard", "source").count().collect()
    } == {2}
