"""Arithmetic that behaves the same whether or not ANSI mode is on."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, sort_array, try_divide, when


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Floating-point division: 0/0 is NaN, other division by 0 is infinite, and nulls propagate."""
    division_by_zero = when(denominator == 0, numerator * math.inf)
    return division_by_zero.otherwise(try_divide(numerator, denominator))


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle elements if its length is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2
