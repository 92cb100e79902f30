"""A keyed permutation of 0 to n - 1 as a column expression, and its inverse.

A Feistel network permutes a domain whose size is the smallest perfect square >= n. Out-of-range
values are re-encrypted until they are in range, known as cycle walking (Black and Rogaway, 2002).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tiercast.functions.arrays import let

FEISTEL_ROUNDS = 8


def permute(index: Column, n: Column, key: Column) -> Column:
    """Return the position of ``index`` in the permutation of ``n`` elements selected by ``key``."""
    return _cycle_walk(index, n, lambda value, radix: _encrypt(value, radix, key))


def unpermute(position: Column, n: Column, key: Column) -> Column:
    """Return the index that ``permute`` maps to ``position``."""
    return _cycle_walk(position, n, lambda value, radix: _decrypt(value, radix, key))


def _cycle_walk(
    start: Column, n: Column, step: Callable[[Column, Column], Column]
) -> Column:
    def walk(first: Column, radix: Column) -> Column:
        # Each out-of-range value is visited at most once, which bounds the number of steps.
        steps = sequence(lit(1), radix * radix - n)
        result = aggregate(
            steps, first, lambda x, _: when(x < n, x).otherwise(step(x, radix))
        )
        return when(first < n, first).otherwise(result)

    def walk_from_start(radix: Column) -> Column:
        return let(step(start.cast("long"), radix), lambda first: walk(first, radix))

    return let(ceil(sqrt(n)), walk_from_start)


def _encrypt(value: Column, radix: Column, key: Column) -> Column:
    def encrypt_round(x: Column, round_num: Column) -> Column:
        left = call_function("div", x, radix)
        right = x % radix
        return (
            right * radix
            + (left + _feistel_round_hash(right, radix, key, round_num)) % radix
        )

    return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, encrypt_round)


def _decrypt(value: Column, radix: Column, key: Column) -> Column:
    def decrypt_round(x: Column, round_num: Column) -> Column:
        left = call_function("div", x, radix)
        right = x % radix
        return (
            pmod(right - _feistel_round_hash(left, radix, key, round_num), radix)
            * radix
            + left
        )

    return aggregate(sequence(lit(FEISTEL_ROUNDS), lit(1)), value, decrypt_round)


def _feistel_round_hash(
    half: Column, radix: Column, key: Column, round_num: Column
) -> Column:
    return pmod(xxhash64(key, round_num, half), radix)
