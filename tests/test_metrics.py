"""Check the eight accuracy metrics against hand-computed values."""

import csv
from math import inf, nan

import pytest

from tests.builders import create_daily_panel, day, create_df
from tiercast.operators.metrics import METRICS, ScoringSettings, score
from tiercast.plans import stages

# Each case is (training values, next two actuals). The forecast repeats the last training value.
CASES = {
    "plain": ([2, 3, 7, 4], [5, 10]),
    "zero_actual": ([1, 3, 1, 3], [0, 4]),
    "all_zero": ([0, 0, 0, 0], [0, 0]),
    "flat_train": ([5, 5, 5, 5], [6, 4]),
    "one_point": ([7], [8, 6]),
}

EXPECTED = {
    "plain": (18.5, 3.5, 4.301163, 0.4, 0.269841, 0.466667, 1.3125, 1.612936),
    "zero_actual": (5, 2, 2.236068, inf, 0.571429, 1, 1, 1.118034),
    "all_zero": (0, 0, 0, nan, nan, nan, nan, nan),
    "flat_train": (1, 1, 1, 0.208333, 0.101010, 0.2, inf, inf),
    "one_point": (1, 1, 1, 0.145833, 0.071795, 0.142857, None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    forecasts = [
        (name, day(len(train) + step), train[-1], day(len(train)))
        for name, (train, _) in CASES.items()
        for step in range(2)
    ]
    return (
        create_df(
            spark, forecasts, "unique_id string, ds date, y_hat double, cutoff date"
        ),
        create_daily_panel(
            spark, {name: train + actual for name, (train, actual) in CASES.items()}
        ),
        create_daily_panel(spark, {name: train for name, (train, _) in CASES.items()}),
    )


def scores(tables, **options):
    return {
        row.unique_id: row
        for row in score(*tables, ScoringSettings(**options)).collect()
    }


def test_default_scoring_settings(tables):
    for name, row in scores(tables).items():
        result = tuple(row[metric] for metric in METRICS)
        assert result == pytest.approx(EXPECTED[name], abs=1e-6, nan_ok=True), name


def test_floor_and_squared_scale(tables):
    result = scores(tables, floor=1, squared_scale=True)
    assert (result["zero_actual"].mape, result["all_zero"].mape) == (1.625, 0)
    assert result["plain"].rmsse == pytest.approx(1.461032)


def test_null_on_zero_skips_division_by_zero(tables):
    result = scores(tables, null_on_zero=True)
    assert result["zero_actual"].mape == 0.25
    assert result["all_zero"].wape is result["flat_train"].mase is None
