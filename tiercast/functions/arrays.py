"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once so that lambdas in ``body`` do not recompute it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum ``func`` over the array elements, returning 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def centred(values: Column) -> Column:
    """Subtract the array's mean from each element."""

    def subtract_mean(array: Column) -> Column:
        mean_expr = try_divide(total(array), size(array))
        return let(mean_expr, lambda mean: transform(array, lambda x: x - mean))

    return let(values, subtract_mean)


def sum_of_squares(values: Column) -> Column:
    """Return the sum of the squared array elements."""
    return total(values, lambda x: x * x)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search.

    Returns 0 if ``value`` is null.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, candidate - 1) <= value, candidate).otherwise(
            count
        )

    bits = sequence(length(F.bin(size(sorted_values))) - 1, lit(0))
    return aggregate(bits, lit(0), search_step)


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Check whether an ascending array contains ``value`` using binary search.

    Returns false if either argument is null.
    """
    found = let(
        value,
        lambda target: get(sorted_values, count_at_most(sorted_values, target) - 1)
        == target,
    )
    return coalesce(found, lit(False))
