"""Tests for staging, surrogate keys, dimensions and the calendar."""

import re
import sys
import unicodedata
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions.keys import LEGACY_KEY_FORMAT, surrogate_key
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    build_fact_rows,
    build_fact_rows_by_lookup,
    prefilter_by_years,
    stage,
)
from blotter.sources.calendar import (
    make_calendar,
    read_calendar_csv,
    write_calendar_csv,
)
from blotter.sources.inputs import read_input
from tests.builders import parse_timestamp, make_df, make_incident
from tests.comparison import to_multiset

UNICODE_SPACES = "".join(
    chr(code_point)
    for code_point in range(sys.maxunicode)
    if unicodedata.category(chr(code_point)) == "Zs"
)

pytestmark = pytest.mark.usefixtures("spark")


def get_staged_values(field, raw_values, column=None):
    raw_df = make_df(
        "raw_incidents",
        *(
            {**make_incident(row_id, "a"), field: text}
            for row_id, text in enumerate(raw_values)
        ),
    )
    rows = sorted(stage(raw_df, ["row_id"]).select("row_id", column or field).collect())
    return dict(zip(raw_values, (value for _, value in rows), strict=True))


def test_timestamps_are_parsed_without_timezone_conversion():
    expected = {
        "2021-03-09T08:05:00.000": parse_timestamp("2021-03-09 08:05"),
        "2021-03-09": parse_timestamp("2021-03-09"),
        "  2021/3/9 08:05 ": parse_timestamp("2021-03-09 08:05"),
        "2021-03/09T08:05:07.9999999999999": parse_timestamp(
            "2021-03-09 08:05:07.999999"
        ),
        "2024-03-10T02:30": parse_timestamp("2024-03-10 02:30"),
        "2202-01-15": parse_timestamp("2202-01-15"),
        "0001-01-01": parse_timestamp("0001-01-01"),
    }
    assert get_staged_values("offense_date", expected, "offense_datetime") == expected
    assert get_staged_values("offense_date", expected) == {
        text: time.date() for text, time in expected.items()
    }


def test_malformed_and_invalid_timestamps_become_null():
    raw_values = [
        None,
        "",
        "2021",
        "2021-03",
        "03/09/2021",
        "2021-02-30",
        "2021-03-09 junk",
        "2021-03-09T",
        "0000-01-01",
    ]
    raw_values += [
        "2021-03-09T25:00",
        "2021-03-09T08:60",
        "2021-03-09T08:05+01:00",
        "2021-03-09\n",
        "\t2021-03-09",
        "epoch",
    ]
    raw_values += [
        "2021-03-09T08",
        "2021-03-09T08:05:00.",
        "12021-03-09",
        "+2021-03-09",
        "２０２１-03-09",
    ]
    assert get_staged_values(
        "offense_date", raw_values, "offense_datetime"
    ) == dict.fromkeys(raw_values)


def test_mutated_iso_timestamps_are_parsed_strictly():
    iso_timestamp = "2021-03-09T08:05:07.000"
    characters = "019-/T :.+Zé\t"
    deletions = [
        iso_timestamp[:index] + iso_timestamp[index + 1 :]
        for index in range(len(iso_timestamp))
    ]
    mutations = sorted(
        {
            text[:index] + char + text[index:]
            for text in deletions
            for index in range(23)
            for char in characters
        }
    )

    def parse_strictly(text):
        match = re.fullmatch(
            r" *(\d{4})[-/](\d\d?)[-/](\d\d?)[T ](\d\d):(\d\d):(\d\d)\.(\d+) *", text
        )
        with suppress(ValueError):
            return match and datetime(
                *map(int, match.groups()[:6]), int(match[7].ljust(6, "0"))
            )

    assert get_staged_values("offense_date", mutations, "offense_datetime") == {
        text: parse_strictly(text) for text in mutations
    }


def test_coordinates_accept_only_finite_nonzero_decimals():
    expected = {
        "35.1": 35.1,
        " -90.25 ": -90.25,
        "+.5": 0.5,
        "5.": 5.0,
        "417E-1": 41.7,
        "999": 999.0,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "0",
            "-0.0",
            "0e5",
            "n/a",
            "41,7",
            "1.5d",
            "1_0",
            "NaN",
            "inf",
            "1e999",
            ".",
        ]
    )
    expected |= dict.fromkeys(
        ["-", "e", "1e", "1 1", "- 1", "1.2.3", "--1", "1\n", "0x1p3", " "]
    )
    assert get_staged_values("latitude", expected) == expected
    assert get_staged_values("latitude", ["0"], "longitude") == {"0": -101.5}


def test_text_is_lowercased_and_trimmed_except_incident_id():
    expected = {
        " AUTO  Theft ": "auto  theft",
        f"{UNICODE_SPACES}É{UNICODE_SPACES}": "é",
        "\ta\n": "\ta\n",
        UNICODE_SPACES: None,
        "": None,
    }
    assert get_staged_values("offense_description", expected) == expected
    assert get_staged_values("incident_number", [" Ab1 "], "incident_id") == {
        " Ab1 ": " Ab1 "
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(UNICODE_SPACES + "\t\nAbÉßİΣω'\\\U00010400"), min_size=40, unique=True
    )
)
def test_text_normalization_matches_python(texts):
    assert get_staged_values("ward", texts) == {
        text: text.strip(UNICODE_SPACES).lower() or None for text in texts
    }


def test_year_prefilter_keeps_all_rows_in_range(spark, awkward_tables):
    raw_df = read_input(spark, awkward_tables, "raw_incidents")
    year_filter = "year(offense_date) BETWEEN 2023 AND 2024"
    prefiltered_df = prefilter_by_years(raw_df, range(2023, 2025))
    assert prefiltered_df.count() < raw_df.count()
    assert to_multiset(stage(prefiltered_df).filter(year_filter)) == to_multiset(
        stage(raw_df).filter(year_filter)
    )


@pytest.mark.parametrize(
    "values, current, earlier",
    [
        (
            ("5", "p2", "3"),
            "1acd0c6b4f9e82dde94802d61e336a8e",
            "531a90626e2634b95ab61f765b37d453",
        ),
        (
            ("5", None, "3"),
            "c063a1ec65a090889a95a57eceb11391",
            "5ffc67f7de435fea95f6b9c5154c82ef",
        ),
        (
            (None, None, None),
            "2fa5491950d66d153d23cfbcfea4e164",
            "c8dfcb92fa60fc880433bb33dfc4b60f",
        ),
    ],
)
def test_surrogate_keys_match_known_hashes(values, current, earlier):
    df = make_df("a string, b string, c string", values)
    assert df.select(
        surrogate_key("abc"), surrogate_key("abc", LEGACY_KEY_FORMAT)
    ).first() == (current, earlier)


def test_dimension_lookup_matches_computed_keys_despite_collisions(
    spark, awkward_tables
):
    staged_df = stage(read_input(spark, awkward_tables, "raw_incidents"))
    assert (
        LOCATION.collisions(staged_df).count() and OFFENSE.collisions(staged_df).count()
    )
    assert to_multiset(
        build_fact_rows_by_lookup(
            staged_df, LOCATION.build(staged_df), OFFENSE.build(staged_df)
        )
    ) == to_multiset(build_fact_rows(staged_df))


def test_calendar_matches_python_datetime(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(5844)]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
        )
        + (day.isoweekday(), f"{day:%A}", day.isoweekday() > 5, day.isocalendar().week)
        for day in days
    ]
    assert to_multiset(make_calendar(spark)) == to_multiset(expected)
    assert (
        make_calendar(spark)
        .filter("date_key <> int(date_format(full_date, 'yyyyMMdd'))")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "last, days",
    [(date(2020, 2, 27), 0), (date(2020, 2, 28), 1), (date(2020, 3, 1), 3)],
)
def test_calendar_csv_round_trip(spark, tmp_path, last, days):
    calendar_df = make_calendar(spark, date(2020, 2, 28), last)
    path = tmp_path / "calendar"
    write_calendar_csv(calendar_df, str(path))
    assert all(
        file.read_text().startswith("date_key,full_date,")
        for file in path.glob("*.csv")
    )
    assert calendar_df.count() == days
    assert to_multiset(read_calendar_csv(spark, str(path))) == to_multiset(calendar_df)
