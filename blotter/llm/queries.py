"""Queries that run each corpus operator with its production parameters, given a session and an input directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    packing,
    piece_codec,
    sharding,
    vector_dedup,
    warc,
    wrappers,
)
from blotter.llm.vocabulary import BYTE_BPE_MODEL, PIECE_MODEL, get_tokenizer_path
from blotter.scratch import new_scratch_location
from blotter.sources.inputs import get_input_location

SEQUENCE_TOKENS = 2048
SHARDS = 40


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from ``input_dir``."""
    return spark.read.parquet(get_input_location(input_dir, name))


def piece_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning its token count and hashes of the ids and text."""
    model_file = get_tokenizer_path(PIECE_MODEL)
    encoded = piece_codec.encode(
        read_table(spark, input_dir, "documents"), model_file, packed=True
    )
    return piece_codec.decode(encoded, model_file).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Pack ``documents`` into training sequences, returning each piece's position and token checksum."""
    pieces = packing.tokenize_and_split(
        documents, get_tokenizer_path(BYTE_BPE_MODEL), SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(
        checksummed if with_ids else checksummed.drop("ids"),
        SEQUENCE_TOKENS,
        ("doc_id", "piece", "ids_crc32"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return pack_documents(read_table(spark, input_dir, "documents"), with_ids=False)


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component at a cosine similarity of at least 0.9."""
    return vector_dedup.find_near_duplicates(
        read_table(spark, input_dir, "embeddings"), threshold=0.9
    )


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive all pages as WARC, make the archives seekable, and describe each page as read back through the index."""
    archive_dir = new_scratch_location(spark, "archives")
    seekable_dir = new_scratch_location(spark, "seekable")
    warc.normalise(
        warc.write_archives(
            read_table(spark, input_dir, "pages"), archive_dir, datetime.now(UTC)
        ),
        seekable_dir,
    )
    return warc.describe_pages(warc.read_records(warc.read_index(spark, seekable_dir)))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return wrappers.extract_main_text(read_table(spark, input_dir, "pages"))


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign all documents to 40 shards with equal row counts, stratified by source.

    ``size`` is the text length in bytes plus a 16-byte record header. ``grown_shard`` is null because sharding by row
    count must be recomputed when a shard is added.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        records, SHARDS, identity=("doc_id", "text_crc32", "size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one retained after exact deduplication by text, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, input_dir, "documents")
    ).drop("text_hash")


EXACT_DUPLICATES_SQL = """
WITH lowered AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's license, if any, and the position of every license notice in its text."""
    scanned = licenses.scan_licenses(read_table(spark, input_dir, "documents"))
    return scanned.select("doc_id", "license", "coverage", "matches")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels outside the holdout set."""
    documents = read_table(spark, input_dir, "documents")
    model = language.train(
        documents.filter(~_is_held_out()), get_tokenizer_path(PIECE_MODEL)
    )
    return language.identify(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 0.9 over three-word shingles."""
    components = jaccard_join.jaccard_components(
        read_table(spark, input_dir, "documents"), width=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")
