import gzip
import hashlib
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from blotter.llm import warc
from blotter.llm.queries import archived_pages, read_table
from tests.builders import make_df, write_parquet_file
from tests.comparison import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


# Synthetic crawl. One content block is itself a WARC record, and one exceeds the chunk size.
RECORDS = [
    make_warc_record("warcinfo", b"software: made up\r\n"),
    make_warc_record(
        "resource",
        make_warc_record("response", b"inside"),
        "WARC-Target-URI: http://a.example/\r\nNote: one\r\n\ttwo\r\n",
    ),
    make_warc_record("metadata", b""),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 9_000,
        "Content-Type: application/http\r\n",
    ),
]


def make_expected_metadata(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def normalise_archives(spark, base_dir: Path, **archives: bytes):
    (base_dir / "in").mkdir(parents=True)
    for name, content in archives.items():
        (base_dir / "in" / f"{name}.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(base_dir / "in"))
    return (
        warc.normalise(archives_df, str(base_dir / "out")).orderBy("source").collect()
    )


def read_gzip_members(archive_uri: str) -> list[bytes]:
    path = archive_uri.removeprefix("file:")
    content = Path(path).read_bytes()
    entries = list(map(json.loads, Path(f"{path}.idx").read_text().splitlines()))
    assert sum(entry["length"] for entry in entries) == len(content)
    return [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ]


def test_normalise_writes_each_record_unchanged_as_a_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    split_mid_record = gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    results = normalise_archives(
        spark,
        tmp_path / "a b+c%20",
        one=gzip.compress(warc_bytes),
        two=split_mid_record,
    )
    assert [
        (row.records, row.error, read_gzip_members(row.archive)) for row in results
    ] == [(4, None, RECORDS)] * 2

    index_df = warc.read_index(spark, str(tmp_path / "a b+c%20" / "out"))
    actual = warc.read_records(
        index_df.filter("url = 'http://a.example/' OR record_type = 'response'")
    ).collect()
    expected = [
        ("one two", make_warc_record("response", b"inside")),
        (None, bytes(range(256)) * 9_000),
    ]
    assert to_multiset(
        [(row.fields.get("note"), bytes(row.payload)) for row in actual]
    ) == to_multiset(expected * 2)


def test_corrupt_archives_keep_complete_records_and_report_errors(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_prefix = b"".join(RECORDS[:2])
    results = normalise_archives(
        spark,
        tmp_path,
        a=gzip.compress(valid_prefix + RECORDS[3][:5_000]),
        b=gzip.compress(valid_prefix + b"junk"),
        c=gzip.compress(valid_prefix + b"WARC/1.0\r\nWARC-Type: x"),
        d=gzip.compress(valid_prefix + RECORDS[3])[:-500],
        e=b"not gzip",
    )
    assert [read_gzip_members(row.archive) for row in results] == [RECORDS[:2]] * 4 + [
        []
    ]
    assert all(row.error for row in results)


def test_task_retry_is_idempotent(spark, tmp_path):
    [result] = normalise_archives(spark, tmp_path, one=gzip.compress(b"".join(RECORDS)))
    files_before = {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    }
    warc._normalise_archive(result.source, result.archive, level=6)
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    } == files_before
    with pytest.raises(FileExistsError):
        warc.normalise(
            make_df("archive string", (result.source,)), str(tmp_path / "out")
        )


def test_archives_roll_over_and_revisit_records_omit_payload(spark, tmp_path):
    pages_df = make_df(
        PAGE_SCHEMA,
        *((page_id, "http://a.example/", "same" * 500) for page_id in range(20)),
    ).coalesce(1)
    archives = warc.write_archives(
        pages_df, str(tmp_path), datetime(2026, 1, 2, tzinfo=UTC), archive_bytes=3_000
    ).collect()
    content = b"".join(
        gzip.decompress(Path(row.archive.removeprefix("file:")).read_bytes())
        for row in archives
    )
    assert len(archives) > 2 and sum(row.records for row in archives) == content.count(
        b"WARC-Date: 2026-01-02T00:00:00Z"
    )
    assert (content.count(b"same"), content.count(b"WARC-Type: revisit")) == (500, 19)


def test_handles_revisits_edge_cases_duplicates_and_column_collisions(spark, tmp_path):
    small_html = "x" * 999
    large_html = "é" * 500
    huge_html = "WARC/1.1\r\n\r\n😀\x00" * 300_000
    rows = [
        (1, "a", small_html),
        (2, "b", small_html),
        (3, None, large_html),
        (5, "c\r\nWARC-Type: revisit", large_html),
        (4, "", large_html),
    ]
    rows += [
        (4, "", large_html),
        (None, "ü", large_html),
        (6, "d", None),
        (7, "e", ""),
        (8, "f", huge_html),
        (8, "f", huge_html),
    ]
    write_parquet_file(
        tmp_path / "pages.parquet",
        f"{PAGE_SCHEMA}, payload int, digest int",
        *((*row, 0, 0) for row in rows),
    )
    expected = [
        make_expected_metadata(
            page_id, html, 5 if html == large_html and page_id != 5 else None
        )
        for page_id, _, html in rows
    ]
    assert to_multiset(archived_pages(spark, str(tmp_path))) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_parquet_file(tmp_path / "pages.parquet", PAGE_SCHEMA)
    assert not archived_pages(spark, str(tmp_path)).collect()


def test_round_trip_on_sample_data(spark, samples):
    expected = [
        make_expected_metadata(row.page_id, row.html)
        for row in read_table(spark, samples, "pages").collect()
    ]
    assert to_multiset(archived_pages(spark, samples)) == to_multiset(expected)
