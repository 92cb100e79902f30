"""Typed literals for embedding small lookup tables in a query plan."""

import datetime
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import datediff, from_json, get, lit
from pyspark.sql.types import DataType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a single array literal, avoiding the per-element expressions that ``F.lit`` creates."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def time_literal(value: datetime.date | None, data_type: DataType | str) -> Column:
    """Build a date or wall-clock timestamp literal without time zone conversion."""
    return lit(None if value is None else value.isoformat()).cast(data_type)


def lookup_by_day(
    day: Column,
    start_date: datetime.date | None,
    end_date: datetime.date | None,
    value_fn: Callable[[datetime.date], object],
    value_type: str,
) -> Column:
    """Look up ``day`` in a literal array of precomputed ``value_fn`` results.

    Returns null for days outside the inclusive range ``start_date`` to ``end_date``.
    """
    n_days = (end_date - start_date).days + 1 if start_date and end_date else 0
    values = (value_fn(start_date + datetime.timedelta(k)) for k in range(n_days))
    return get(
        array_literal(values, value_type),
        datediff(day, time_literal(start_date, "date")),
    )
