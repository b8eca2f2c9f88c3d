"""WARC utilities: write pages to archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. `normalise` decompresses it once, rewrites
each record as a separate gzip member, and stores the member offsets in a sidecar index. Any task can then read any
record, and filtering the index avoids reading unneeded records.

Tasks stream files through PyArrow, so locations must be on a file system that it supports and all executors share.
Files are written to a temporary path and renamed on completion, so tasks are safe to retry.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import ragged, warc_format
from blotter.llm.frames import batch_from_rows, materialize_job, text_or_empty
from blotter.operators.skew import salted_join
from blotter.scratch import materialize
from blotter.session import get_shuffle_partitions
from blotter.sources import files

INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20

_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 64 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to whole-file gzip archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits of it. Null html becomes an empty payload, a null url becomes ``about:blank``, and
    a null id is omitted from the header and sorts lowest. Duplicate rows produce identical records. Other columns are
    ignored.

    Returns each ``archive`` with its number of ``records``, or no rows for empty input. Use this result instead of
    listing the folder, which may also contain archives from failed task attempts. Each archive holds about
    ``archive_bytes`` before compression.
    """
    spark = pages.sparkSession
    folder = _create_output_folder(spark, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = ragged.rebatch(batches, "payload", _BATCH_BYTES)
        records = (
            warc_format.format_page(page, warc_date)
            for batch in resized_batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            archive = f"{folder}/pages-{uuid4().hex}.warc.gz"
            record_count = 0
            bytes_written = 0
            with (
                _atomic_write(archive) as file,
                gzip.GzipFile("", "wb", level, file) as stream,
            ):
                for record in chain([first_record], records):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + stream.write(record),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield batch_from_rows(_WRITE_RESULT_SCHEMA, [(archive, record_count)])

    return materialize_job(
        spark,
        "archives",
        lambda: _mark_revisits(pages, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        ),
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's ``payload``, ``digest`` and ``record_id``, plus ``refers_to`` for revisits."""
    records = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    records = records.withColumn("digest", F.sha1("payload"))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_id)

    candidates = records.where(F.octet_length("payload") >= min_revisit_bytes)
    candidates = materialize(
        candidates.select("digest", "page_id", "record_id"), "digests"
    )
    originals = candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id"))["record_id"].alias("refers_to")
    )
    revisits = salted_join(
        candidates, originals, ["digest"], spread_by=F.col("record_id")
    ).where("record_id <> refers_to")
    return records.join(
        materialize(revisits.select("record_id", "refers_to").distinct(), "revisits"),
        "record_id",
        "left",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``*.warc.gz`` files in ``folder``, such as crawler output, as an ``archive`` column of paths."""
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return archive_files.select(F.col("path").alias("archive"))


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each ``archive`` into a new ``folder`` with one gzip member per record and a sidecar index.

    Record bytes are preserved. A source may contain one or more gzip streams with arbitrary boundaries; a task holds
    one compressed record in memory at a time. Returns each ``source`` with its new ``archive``, the number of
    ``records``, and an ``error`` if it is corrupt, in which case the complete records before the corruption are kept.
    Null and duplicate locations are skipped.
    """
    spark = archives.sparkSession
    folder = _create_output_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (
            source for batch in batches for source in batch["archive"].to_pylist()
        ):
            # Prefix a hash of the path, since sources in different folders may share a file name.
            target = f"{folder}/{hashlib.sha1(source.encode()).hexdigest()[:12]}-{posixpath.basename(source)}"
            yield batch_from_rows(
                _NORMALISE_RESULT_SCHEMA,
                [(source, target, *_normalise_archive(source, target, level))],
            )

    sources = (
        archives.select("archive")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return materialize(
        sources.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        ),
        "normalised",
    )


def _normalise_archive(source: str, target: str, level: int) -> tuple[int, str | None]:
    """Normalise one archive. The index is committed last, so its presence means the archive is complete."""
    filesystem, path = _resolve_location(source)
    record_count = 0
    with (
        filesystem.open_input_stream(path, compression=None) as file,
        gzip.open(file) as stream,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            while header := warc_format.read_header(stream):
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                chunks = map(
                    compressor.compress, warc_format.read_whole_record(stream, *header)
                )
                member = b"".join([*chunks, compressor.flush()])
                _, fields = header
                entry = {
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (
            warc_format.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            return record_count, str(error)
    return record_count, None


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes in ``folder``: each record's ``archive``, ``offset``, ``length``, type, id and ``url``."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return entries.select(
        F.left(index_path, F.length(index_path) - len(INDEX_SUFFIX)).alias("archive"),
        "*",
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``archive``, ``offset``, header ``fields`` and ``payload``.

    Field names are lowercased. A revisit has an empty payload; its content is stored in the record it refers to.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            filesystem, path = _resolve_location(archive)
            with filesystem.open_input_file(path) as file:
                for entry in entries:
                    record = io.BytesIO(
                        zlib.decompress(
                            file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                        )
                    )
                    _, fields = warc_format.read_header(record)
                    payload = warc_format.extract_payload(
                        b"".join(warc_format.read_block(record, fields)), fields
                    )
                    buffer.append((archive, entry["offset"], fields, payload))
                    if (
                        buffered_bytes := buffered_bytes + record.tell()
                    ) >= _BATCH_BYTES:
                        yield batch_from_rows(_RECORD_SCHEMA, buffer)
                        buffer, buffered_bytes = [], 0
        yield batch_from_rows(_RECORD_SCHEMA, buffer)

    sorted_index = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return sorted_index.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, full payload size and SHA-1, type and referenced page of each response or revisit.

    The size and digest are computed from the bytes read. Both are null for a revisit whose response is missing.
    """
    fields = F.col("fields")
    record_stats = records.where(
        fields["warc-type"].isin("response", "revisit")
    ).select(
        fields[warc_format.PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
    )
    record_stats = materialize(record_stats, "records")
    responses = record_stats.where("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    revisits = record_stats.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = salted_join(
        revisits, originals, ["response_id"], spread_by=F.col("page_id"), how="left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.create_folder(spark, folder)


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path."""
    if local_match := re.fullmatch("(?:file:/*)?(/.*)", location):
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success."""
    filesystem, path = _resolve_location(location)
    temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)
