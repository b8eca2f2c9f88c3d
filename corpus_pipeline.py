"""From raw documents to packed training sequences: language filter, exact dedup, near dedup, packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import language
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.frames import materialize_job, unpack_row_struct
from blotter.llm.groups import filter_documents
from blotter.llm.jaccard_join import jaccard_components
from blotter.llm.queries import pack_documents, read_table
from blotter.llm.vocabulary import PIECE_MODEL, get_tokenizer_path
from blotter.session import get_session

MIN_LANGUAGE_SCORE = 0.5
WORDS_PER_SHINGLE = 5
NEAR_DUPLICATE_THRESHOLD = 0.8


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the labelled documents.

    Texts that are null or contain no letters are dropped. Unlabelled documents are scored like any other, and duplicate
    rows are kept or dropped together. If there are no labels to train on, every text containing a letter is kept.
    """
    model = language.train(docs, get_tokenizer_path(PIECE_MODEL))
    if not model.languages:
        return docs.filter(F.col("text").rlike(language.LETTER))
    scored_df = language.identify(
        docs.select(F.struct("*").alias("row")), model, text="row.text"
    )
    return unpack_row_struct(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest ID.

    Null text is treated as empty, and null IDs sort lowest. Rows with the same ID but different text are distinct documents.
    """
    retained_groups = (
        find_exact_duplicates(docs).filter("kept").groupBy("text_sha256", "doc_id")
    )
    return filter_documents(
        docs, retained_groups.agg(F.min("text_hash").alias("text_hash"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by shingle Jaccard similarity, keeping the row with the smallest ID per connected component.

    Texts without words never match and are kept. A null ID is selected only if its component has no non-null ID.
    """
    return filter_documents(
        docs,
        jaccard_components(docs, WORDS_PER_SHINGLE, NEAR_DUPLICATE_THRESHOLD).filter(
            "kept"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its token ``ids`` and position in the training sequences.

    Null text is treated as empty, and duplicate rows are each packed. `packing.assemble_sequences` concatenates the
    chunks into sequences.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_job(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
