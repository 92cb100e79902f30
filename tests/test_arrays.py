"""Tests for binary search on array columns against the standard library's ``bisect``."""

from bisect import bisect_right

from pyspark.sql.functions import col

from tests.builders import create_df
from tiercast.functions.arrays import count_at_most, sorted_contains


def test_binary_search_matches_bisect_across_lengths_and_positions(spark):
    arrays = [[2 * (k // 2) for k in range(n)] for n in range(18)]
    rows = [(values, target) for values in arrays for target in [None, *range(-1, 18)]]
    args = col("values"), col("wanted")
    df = create_df(spark, rows, "values array<int>, wanted int")
    result = df.select("*", count_at_most(*args), sorted_contains(*args))
    for values, target, count, contains_target in result.collect():
        assert count == (0 if target is None else bisect_right(values, target))
        assert contains_target == (target in values)
