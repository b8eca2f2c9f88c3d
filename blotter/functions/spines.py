"""Date spines: gap-free sequences of dates at regular intervals."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAYS_PER_UNIT = {"day": 1, "week": 7}


@dataclass(frozen=True)
class DateSpine:
    """Dates from ``first`` to ``last`` inclusive, in steps of ``every`` days, weeks or months (set by ``unit``).

    Month offsets are always relative to ``first``, with the day clamped to the end of shorter months.
    """

    first: date
    last: date
    unit: Literal["day", "week", "month"] = "day"
    every: int = 1

    def __post_init__(self):
        if self.unit not in (*_DAYS_PER_UNIT, "month") or self.every < 1:
            raise ValueError("a step is one or more days, weeks or months")

    @property
    def step(self) -> str:
        """The human-readable step interval, such as "week" or "3 months"."""
        return self.unit if self.every == 1 else f"{self.every} {self.unit}s"

    def days(self) -> Column:
        """Return all spine dates as an array column."""
        if self.last < self.first:
            return F.array().cast("array<date>")
        candidate_dates = F.transform(
            F.sequence(F.lit(0), self._steps_to(_date_literal(self.last))), self._after
        )
        return F.filter(
            candidate_dates, lambda date_col: date_col <= _date_literal(self.last)
        )

    def next_day(self, date_col: Column) -> Column:
        """Return the first spine date on or after ``date_col``, or null if there is none."""
        next_date = self._after(self._steps_to(date_col))
        return F.when(
            date_col.isNotNull() & (next_date <= _date_literal(self.last)), next_date
        )

    def _after(self, steps: Column) -> Column:
        if self.unit == "month":
            return F.add_months(_date_literal(self.first), steps * self.every)
        return F.date_add(
            _date_literal(self.first), steps * (self.every * _DAYS_PER_UNIT[self.unit])
        )

    def _steps_to(self, date_col: Column) -> Column:
        """Return the minimum number of steps needed to reach or pass ``date_col``."""
        if self.unit == "month":
            elapsed_units = (
                (F.year(date_col) - self.first.year) * 12
                + F.month(date_col)
                - self.first.month
            )
        else:
            elapsed_units = (
                F.date_diff(date_col, _date_literal(self.first))
                / _DAYS_PER_UNIT[self.unit]
            )
        steps = F.greatest(F.floor(elapsed_units / self.every), F.lit(0)).cast("int")
        return steps + (self._after(steps) < date_col).cast("int")


def _date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")
