"""Calendar month values for driver-side date arithmetic, used before a job reads any data."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, stored as months since January of year 0 and formatted as YYYYMM."""

    index: int

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year * 12 + day.month - 1)

    @classmethod
    def parse(cls, period: str) -> Month:
        if not re.fullmatch(PERIOD_PATTERN, period):
            raise ValueError(f"{period!r} is not a month written as YYYYMM")
        return cls(int(period[:4]) * 12 + int(period[4:]) - 1)

    @property
    def first_day(self) -> date:
        return date(self.index // 12, self.index % 12 + 1, 1)

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to `end`, inclusive."""
        return [Month(index) for index in range(self.index, end.index + 1)]

    def __add__(self, months: int) -> Month:
        return Month(self.index + months)

    def __sub__(self, months: int) -> Month:
        return Month(self.index - months)

    def __str__(self) -> str:
        return f"{self.index // 12:04d}{self.index % 12 + 1:02d}"


def year_before(day: date) -> date:
    """Return the same date one year earlier, mapping 29 February to 28 February."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
