"""Tests for date spines."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.functions.spines import DateSpine
from tests.builders import make_df

day = date.fromisoformat


@pytest.mark.parametrize(
    "last, unit, every, days",
    [
        ("2024-02-02", "day", 1, ["2024-01-31", "2024-02-01", "2024-02-02"]),
        ("2024-02-19", "day", 10, ["2024-01-31", "2024-02-10"]),
        ("2024-02-28", "week", 2, ["2024-01-31", "2024-02-14", "2024-02-28"]),
        (
            "2024-05-30",
            "month",
            1,
            ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"],
        ),
        ("2025-03-01", "month", 13, ["2024-01-31", "2025-02-28"]),
        ("2024-01-31", "month", 1, ["2024-01-31"]),
        ("2024-01-30", "week", 1, []),
    ],
)
def test_spine_generates_dates_and_finds_next_date(spark, last, unit, every, days):
    spine, days = DateSpine(day("2024-01-31"), day(last), unit, every), list(
        map(day, days)
    )
    input_dates = [
        date.min,
        date.max,
        *(spine.first + timedelta(offset) for offset in range(-40, 430)),
    ]
    actual = (
        make_df("day date", *zip([*input_dates, None]))
        .select("day", spine.next_day(F.col("day")), spine.days())
        .collect()
    )
    assert actual[0][2] == days
    expected = {
        input_date: min((d for d in days if d >= input_date), default=None)
        for input_date in input_dates
    }
    assert {row[0]: row[1] for row in actual} == expected | {None: None}


@pytest.mark.parametrize("unit, every", [("day", 0), ("year", 1)])
def test_spine_rejects_invalid_step(unit, every):
    with pytest.raises(ValueError, match="a step is"):
        DateSpine(date.min, date.max, unit, every)
