"""Tests for ingesting recorded feed pages and portal downloads. No test opens a network connection."""

import json
from io import BytesIO

import pytest
from blotter.plans.feed_report import build_feed_report
from blotter.plans.layout import FACT, RAW
from blotter.queries import ingestion, streams
from blotter.sources.json_lines import read_json_lines
from tests.builders import (
    make_df,
    make_incident,
    make_page,
    make_feed_record,
    stopped_before_publishing,
    write_input_tables,
)
from tests.comparison import to_multiset

# Dummy token for tests only.
TOKEN = "not-a-real-token"


def pages(*rows):
    return make_df("feed_pages", *rows)


def read_incident_keys(warehouse):
    return sorted(
        map(
            tuple, warehouse.read(RAW).select("dataset_id", "incident_number").collect()
        )
    )


@pytest.mark.parametrize(
    "usual",
    ['"geocode": {"score": 1}, "flags": ["a"]', '"geocode": "{}", "flags": [7]'],
)
def test_nested_field_parsing_is_independent_of_majority_schema(spark, tmp_path, usual):
    expected_by_payload = {
        '"geocode": {}, "flags": []': ((None, None), []),
        '"geocode": {"score": 7, "score": 8, "method": 5.10}, "flags": ["a", null, "a"]': (
            ("5.10", 8),
            ["a", None, "a"],
        ),
        '"geocode": {"score": 7.0, "Method": "x"}, "flags": [1e2, true, ["|"]]': (
            (None, None),
            ["1e2", "true", '["|"]'],
        ),
        '"geocode": {"score": "7", "method": {"a": null}}, "flags": "[]"': (
            ('{"a":null}', None),
            None,
        ),
        '"geocode": {"score": 9223372036854775808}, "flags": {}': ((None, None), None),
        '"geocode": [{"score": 1}], "Flags": ["a"]': (None, None),
    }
    body = f"[{', '.join([*(f'{{{fields}}}' for fields in expected_by_payload), *[f'{{{usual}, \":id\": \"usual\"}}'] * 9])}]"
    result_df = ingestion.feed_nested_fields(
        spark,
        write_input_tables(tmp_path, feed_pages=[make_page("a", 1, 0, body, limit=99)]),
    )
    assert to_multiset(
        result_df.filter("source_id IS NULL").select("geocode", "flags")
    ) == to_multiset(expected_by_payload.values())


@pytest.mark.parametrize(
    "query, column",
    [
        (ingestion.ingest_paged_feed, "incident_number"),
        (ingestion.feed_filtered_scan, "incident_number"),
        (streams.stream_pages_to_staging, "incident_id"),
    ],
)
def test_all_readers_preserve_raw_values(spark, tmp_path, query, column):
    verbatim_values = [
        "20230001.50",
        "1e2",
        "-0",
        "12345678901.234567890",
        "1E+400",
        "true",
        '{"k\\"":[5.10,"5|5","|"]}',
    ]
    decoded_by_json = {
        '"1", "incident_number" : "2"': "2",
        '"|\\"a\\": 5\\\\"': '|"a": 5\\',
        '"[1.0]"': "[1.0]",
        '""': "",
        "null": None,
    }
    records = (
        f'{{"offense_date": "2023-01-05", "incident_number": {value}}}'
        for value in (*verbatim_values, *decoded_by_json)
    )
    # Intentionally malformed bodies: each tries to close the enclosing JSON array.
    malformed_bodies = [
        '[{"incident_number": "c", "offense_date": "2023-01-05"}]' + suffix
        for suffix in (",[]] <html>", ',[{"seal":1}]]')
    ]
    feed_pages = [
        make_page("a", pull, 0, body, limit=99)
        for pull, body in enumerate([f" \n[{', '.join(records)}]\n", *malformed_bodies])
    ]
    result_df = query(
        spark, write_input_tables(tmp_path, feed_pages=feed_pages)
    ).select(column)
    assert to_multiset(result_df) == to_multiset(
        zip([*verbatim_values, *decoded_by_json.values()])
    )


@pytest.mark.parametrize("geocode", [{"score": 9}, {}, None])
def test_json_lines_round_trip_when_nested_field_is_always_null(
    spark, tmp_path, geocode
):
    rows = [make_incident(1, "a", geocode=geocode), make_incident(2, "b")]
    loaded_df = ingestion.raw_from_json_lines(
        spark, write_input_tables(tmp_path, raw_incidents=rows)
    )
    assert to_multiset(loaded_df) == to_multiset(make_df("raw_incidents", *rows))


def test_read_json_lines_infers_types_except_for_text_fields(spark, tmp_path):
    (tmp_path / "rows.jsonl").write_text(
        '{"ward": 5, ":id": 1}\n{"geocode": {"score": 9}}\n'
    )
    df = read_json_lines(spark, str(tmp_path / "rows.jsonl"), ["ward", "absent"])
    assert (
        df.schema.simpleString()
        == "struct<ward:string,absent:string,:id:bigint,geocode:struct<score:bigint>>"
    )
    assert to_multiset(df) == to_multiset(
        [("5", None, 1, None), (None, None, None, (9,))]
    )


def test_feed_report_resumes_without_source_pages(warehouse):
    pages_df = pages(
        make_page("a", 1, 0, [make_feed_record("1", offense_category="Theft")]),
        make_page("b", 1, 0, None),
    )
    with stopped_before_publishing(FACT):
        build_feed_report(warehouse, pages_df, range(2023, 2024), limit=5)
    assert build_feed_report(warehouse, None, range(2023, 2024), limit=5).collect() == [
        ("a", 1, 2023, "theft", 1)
    ]
