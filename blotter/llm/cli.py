"""CLI for the corpus operators. Each command reads SOURCE (Parquet unless noted) and writes a new TARGET."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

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
from blotter.scratch import new_scratch_location, scratch_scope
from blotter.session import get_session
from blotter.sources import files


class IncompleteError(RuntimeError):
    """Raised after a command writes partial output because some of its input was unreadable."""


def archive(spark: SparkSession, source: str, target: str) -> None:
    """Write pages (page_id, url, html) as seekable WARC files, each with a sidecar index."""
    archives = warc.write_archives(
        spark.read.parquet(source),
        new_scratch_location(spark, "archives"),
        datetime.now(UTC),
    )
    warc.normalise(archives, target)


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Make a folder of *.warc.gz files seekable. TARGET/_report lists each archive's records and any corruption."""
    report_df = warc.normalise(warc.list_archives(spark, source), target)
    report_df.write.json(f"{target}/_report")
    if corrupt_count := report_df.filter("error IS NOT NULL").count():
        raise IncompleteError(
            f"damaged archives: {corrupt_count}; see {target}/_report"
        )


def extract(spark: SparkSession, source: str, target: str) -> None:
    """Extract the main text of pages (page_id, url, html)."""
    wrappers.extract_main_text(spark.read.parquet(source)).write.parquet(target)


def learn_languages(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: str,
    label: str = "lang",
) -> None:
    """Train a language identification model on labeled texts, using a SentencePiece vocabulary."""
    language.save_model(
        spark,
        language.train(spark.read.parquet(source), tokenizer, label=label),
        target,
    )


def identify_languages(
    spark: SparkSession, source: str, target: str, *, model: str
) -> None:
    """Add each text's language and score, by a model that learn-languages stored."""
    language.identify(
        spark.read.parquet(source), language.load_model(spark, model)
    ).write.parquet(target)


def scan_licenses(
    spark: SparkSession, source: str, target: str, *, min_coverage: float = 0.8
) -> None:
    """Annotate each text with the license notices it contains."""
    licenses.scan_licenses(
        spark.read.parquet(source), min_coverage=min_coverage
    ).write.parquet(target)


def exact_copies(
    spark: SparkSession, source: str, target: str, *, index: str = ""
) -> None:
    """Group exact duplicate documents (doc_id, text). A persistent index extends the grouping across runs."""
    hash_index = exact_dedup.HashIndex(
        spark, index or new_scratch_location(spark, "index")
    )
    hash_index.insert(spark.read.parquet(source)).write.parquet(target)


def near_copies(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> None:
    """Group near-duplicate documents (doc_id, text) by the Jaccard similarity of their word shingles."""
    documents_df = spark.read.parquet(source)
    jaccard_join.jaccard_components(
        documents_df, width, threshold, count_links=count_links
    ).write.parquet(target)


def near_embeddings(
    spark: SparkSession, source: str, target: str, *, threshold: float = 0.9
) -> None:
    """Group near-duplicate vectors (vec_id, embedding) by cosine similarity."""
    vector_dedup.find_near_duplicates(
        spark.read.parquet(source), threshold
    ).write.parquet(target)


def encode(spark: SparkSession, source: str, target: str, *, tokenizer: str) -> None:
    """Replace each text with its token IDs, using a SentencePiece model."""
    piece_codec.encode(spark.read.parquet(source), tokenizer).drop(
        "text"
    ).write.parquet(target)


def decode(spark: SparkSession, source: str, target: str, *, tokenizer: str) -> None:
    """Add the decoded text for token IDs written by the encode command."""
    piece_codec.decode(spark.read.parquet(source), tokenizer).write.parquet(target)


def pack(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: str,
    capacity: int = 2048,
) -> None:
    """Tokenize documents (doc_id, text) with a byte-level BPE model and pack them into training sequences."""
    chunks_df = packing.tokenize_and_split(
        spark.read.parquet(source), tokenizer, capacity
    )
    packing.assemble_sequences(packing.pack(chunks_df, capacity)).write.parquet(target)


def shard(
    spark: SparkSession, source: str, target: str, *, shards: int, seed: int = 0
) -> None:
    """Partition documents (doc_id, text, source) into shuffled shards, stratified by source."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(source), shards, seed=seed), target
    )


COMMANDS = (
    archive,
    normalise,
    extract,
    learn_languages,
    identify_languages,
    scan_licenses,
    exact_copies,
    near_copies,
    near_embeddings,
    encode,
    decode,
    pack,
    shard,
)


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    """Add SOURCE, TARGET and an option for each keyword-only parameter of ``command``."""
    parser.add_argument("source", metavar="SOURCE")
    parser.add_argument("target", metavar="TARGET")
    parser.set_defaults(command=command)
    for param in inspect.signature(command).parameters.values():
        if param.kind is not param.KEYWORD_ONLY:
            continue
        flag = f"--{param.name.replace('_', '-')}"
        if param.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif param.default is param.empty:
            parser.add_argument(flag, type=param.annotation, required=True)
        else:
            parser.add_argument(
                flag,
                type=param.annotation,
                default=param.default,
                help="default: %(default)r",
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its target exists, a value is out of range, or some input was unreadable."""
    parser = argparse.ArgumentParser(prog="python -m blotter.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))

    spark = get_session()
    try:
        # Check the target first so that a rerun doesn't add entries to a persistent index.
        if files.exists(spark, options["target"]):
            raise FileExistsError(f"{options['target']} exists already")
        with scratch_scope(spark):
            options.pop("command")(spark, **options)
    except (FileExistsError, IncompleteError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
