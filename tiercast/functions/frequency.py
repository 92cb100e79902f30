"""Column expressions for time grids defined by pandas-style frequency aliases."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    expr,
    floor,
    hour,
    lit,
    month,
    unix_date,
    year,
)


@dataclass(frozen=True, kw_only=True)
class Frequency(ABC):
    """A regular time grid consisting of every ``multiple``-th point of a base grid."""

    multiple: int = 1

    @staticmethod
    def parse(alias: str) -> "Frequency":
        """Parse an alias such as ``D``, ``3D``, ``h``, ``W-FRI``, ``MS``, ``M`` or ``QE``."""
        match = re.fullmatch(r"([1-9][0-9]*)?([A-Za-z-]+)", alias)
        if not match or match[2] not in _BASE_FREQUENCIES:
            supported = ", ".join(_BASE_FREQUENCIES)
            raise ValueError(
                f"Unknown frequency {alias!r}; use one of {supported}, or a multiple"
            )
        return replace(_BASE_FREQUENCIES[match[2]], multiple=int(match[1] or 1))

    def period(self, ds: Column) -> Column:
        """Return the period index of ``ds``, which increases by one per grid point."""
        index = self._index(ds)
        return index if self.multiple == 1 else floor(index / self.multiple).cast("int")

    @abstractmethod
    def after(self, ds: Column, steps: Column | int) -> Column:
        """Return the ``steps``-th grid point strictly after ``ds``; ``ds`` may be off the grid."""

    @abstractmethod
    def grid_point(self, start: Column, position: Column | int) -> Column:
        """Return the point at zero-based ``position`` in the grid starting on or after ``start``."""

    @abstractmethod
    def grid_size(self, start: Column, end: Column) -> Column:
        """Count the grid points from ``start`` to ``end``, inclusive."""

    @abstractmethod
    def _index(self, ds: Column) -> Column:
        """Return the index of the last base grid point on or before ``ds``."""


@dataclass(frozen=True, kw_only=True)
class FixedFrequency(Frequency):
    """A frequency with fixed wall-clock intervals, anchored at the start of the data."""

    unit: Literal["hour", "day"]

    def after(self, ds: Column, steps: Column | int) -> Column:
        start = ds if self.unit == "day" else ds.cast("timestamp_ntz")
        return start + lit(steps * self.multiple).cast(f"interval {self.unit}")

    def grid_point(self, start: Column, position: Column | int) -> Column:
        return self.after(start, position)

    def grid_size(self, start: Column, end: Column) -> Column:
        elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
        return (
            floor(elapsed.cast(f"interval {self.unit}").cast("long") / self.multiple)
            + 1
        )

    def _index(self, ds: Column) -> Column:
        day = unix_date(ds.cast("date"))
        return day if self.unit == "day" else day * 24 + hour(ds.cast("timestamp_ntz"))


@dataclass(frozen=True, kw_only=True)
class CalendarFrequency(Frequency):
    """A calendar-anchored frequency with one date every ``length`` days or months.

    Intervals of that length are counted from 1970-01-01, and each grid point is ``lead_days``
    before the start of an interval. For example, month ends are month starts minus one day.
    """

    unit: Literal["day", "month"]
    length: int
    lead_days: int
    closes_period: bool

    def after(self, ds: Column, steps: Column | int) -> Column:
        return self._point(self._index(ds) + steps * self.multiple)

    def grid_point(self, start: Column, position: Column | int) -> Column:
        return self._point(self._next_index(start) + position * self.multiple)

    def grid_size(self, start: Column, end: Column) -> Column:
        return floor((self._index(end) - self._next_index(start)) / self.multiple) + 1

    def label(self, ds: Column) -> Column:
        """Return the grid point that labels the week, month, quarter or year containing ``ds``."""
        return self._point(
            self._next_index(ds) if self.closes_period else self._index(ds)
        )

    def days_of(self, label: Column) -> tuple[Column, Column]:
        """Return the first and last dates of the period identified by ``label``."""
        if self.closes_period:
            return date_add(self.after(label, -1), 1), label
        return label, date_sub(self.after(label, 1), 1)

    def _index(self, ds: Column) -> Column:
        day = date_add(ds.cast("date"), self.lead_days)
        if self.unit == "day":
            units_since_epoch = unix_date(day)
        else:
            units_since_epoch = (year(day) - 1970) * 12 + month(day) - 1
        return floor(units_since_epoch / self.length).cast("int")

    def _next_index(self, ds: Column) -> Column:
        """Return the index of the first base grid point on or after ``ds``."""
        return self._index(date_sub(ds.cast("date"), 1)) + 1

    def _point(self, index: Column) -> Column:
        add_units = date_add if self.unit == "day" else add_months
        start = add_units(expr("DATE '1970-01-01'"), (index * self.length).cast("int"))
        return date_sub(start, self.lead_days)


def _weekly_frequency(weekday: str) -> CalendarFrequency:
    """Build a frequency for weeks ending on ``weekday``; the epoch, 1970-01-01, was a Thursday."""
    lead_days = (_WEEKDAYS.index("THU") - _WEEKDAYS.index(weekday)) % 7
    return CalendarFrequency(
        unit="day", length=7, lead_days=lead_days, closes_period=True
    )


def _monthly_frequency(months: int, at_end: bool) -> CalendarFrequency:
    lead_days = 1 if at_end else 0
    return CalendarFrequency(
        unit="month", length=months, lead_days=lead_days, closes_period=at_end
    )


_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

_BASE_FREQUENCIES: dict[str, Frequency] = {
    "h": FixedFrequency(unit="hour"),
    "H": FixedFrequency(unit="hour"),
    "D": FixedFrequency(unit="day"),
    "W": _weekly_frequency("SUN"),
    **{f"W-{weekday}": _weekly_frequency(weekday) for weekday in _WEEKDAYS},
    **{
        prefix + suffix: _monthly_frequency(months, at_end=suffix != "S")
        for prefix, months in (("M", 1), ("Q", 3), ("Y", 12))
        for suffix in ("", "E", "S")
    },
}
