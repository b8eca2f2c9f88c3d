"""Input builders for tests with hand-computed expected results."""

from datetime import date

from tests.builders import parse_timestamp, make_incident


def incidents(columns: str, *rows: tuple) -> list[dict]:
    """Build valid raw incidents numbered from 0, overriding the space-separated ``columns`` with each row's values."""
    return [
        make_incident(row_id, f"n{row_id}")
        | dict(zip(columns.split(), row, strict=True))
        for row_id, row in enumerate(rows)
    ]


def runs(**timestamps: str) -> list[tuple]:
    """Build extract run log rows from keyword arguments such as ``run_7="2023-06-01"``."""
    return [
        (int(name.removeprefix("run_")), parse_timestamp(ts), False)
        for name, ts in timestamps.items()
    ]


def make_calendar_row(iso_date: str) -> tuple[int, str]:
    """Build the calendar file row for a date as an ``(ordinal, CSV line)`` tuple."""
    day = date.fromisoformat(iso_date)
    is_weekend = str(day.isoweekday() > 5).lower()
    return (
        day.toordinal(),
        f"{day:%Y%m%d,%F,%Y},{(day.month + 2) // 3},{day:%m,%B,%d,%u,%A},{is_weekend},{day:%V}",
    )
