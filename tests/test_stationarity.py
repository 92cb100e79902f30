"""Tests for seasonal strength, KPSS and differencing orders against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import create_df, get_physical_plan, load_training_histories
from tiercast.operators.stationarity import build_stationarity_report
from tiercast.queries import preparation

NOISE = np.random.default_rng(6).normal(size=300)
WEEKLY_PATTERN = np.resize([9.0, 1, 4, 0, 20, 3, 7], 300)
TYPICAL_SERIES = [
    NOISE,
    NOISE.cumsum(),
    NOISE.cumsum().cumsum(),
    WEEKLY_PATTERN + NOISE,
    np.arange(30.0),
]
EDGE_CASE_SERIES = [
    np.zeros(40),
    np.full(40, -3.0),
    np.ones(1),
    NOISE[:2],
    WEEKLY_PATTERN,
    1e200 * NOISE.cumsum(),
]
COLUMNS = ["seasonal_strength", "kpss", "sd", "d", "kpss_after"]


def reference_seasonal_strength(y, m):
    if m == 1 or len(y) < 3 * m:
        return None
    trend = pd.Series(y).rolling(m).mean().rolling(2 - m % 2).mean().shift(-(m // 2))
    detrended = (y - trend).dropna()
    remainder = detrended - detrended.groupby(detrended.index % m).transform("mean")
    return (
        1 - remainder.var() / detrended.var() if detrended.std(ddof=0) > 1e-10 else None
    )


def reference_kpss(y):
    e, n = y - y.mean(), len(y)
    lags = int(3 * np.sqrt(n) / 13)
    weighted_autocov = sum(
        (1 - k / (lags + 1)) * e[k:] @ e[:-k] for k in range(1, lags + 1)
    )
    return (
        (e.cumsum() ** 2).sum() / n / (e @ e + 2 * weighted_autocov)
        if e.std() > 1e-10
        else None
    )


def reference_report(history, m, max_diffs=2):
    y = differenced = history / (np.abs(history).max() or 1)
    sd = int(max_diffs > 0 and (reference_seasonal_strength(y, m) or 0) > 0.64)
    d = 0
    if sd:
        differenced = y[m:] - y[:-m]
    while sd + d < max_diffs and (reference_kpss(differenced) or 0) > 0.463:
        differenced, d = np.diff(differenced), d + 1
    return (
        reference_seasonal_strength(y, m),
        reference_kpss(y),
        sd,
        d,
        reference_kpss(differenced),
    )


def collect_report(spark, histories, *settings):
    rows = [(k, None if y is None else list(y)) for k, y in enumerate(histories)]
    df = create_df(spark, rows, "unique_id int, history array<double>")
    return (
        build_stationarity_report(df, *settings)
        .orderBy("unique_id")
        .select(COLUMNS)
        .collect()
    )


def test_selects_differencing_orders_for_typical_series(spark):
    report = collect_report(spark, TYPICAL_SERIES, 7)
    assert [row.d for row in report] == [0, 1, 2, 0, 1]
    assert [row.sd for row in report] == [0, 0, 0, 1, 0]


@pytest.mark.parametrize("settings", [(7, 2), (14, 1), (1, 3), (7, 0)])
def test_statistics_match_reference(spark, settings):
    for history, row in zip(
        TYPICAL_SERIES + EDGE_CASE_SERIES,
        collect_report(spark, TYPICAL_SERIES + EDGE_CASE_SERIES, *settings),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(
            reference_report(history, *settings), abs=1e-9
        )


def test_handles_null_or_empty_histories_and_empty_input(spark):
    assert collect_report(spark, [None, []], 7) == [
        (None,) * 5,
        (None, None, 0, 0, None),
    ]
    assert collect_report(spark, [], 7) == []


def test_reports_all_wholesale_series_without_python_udfs(spark, data_dir):
    result = preparation.series_stationarity(spark, data_dir)
    assert "Python" not in get_physical_plan(result)
    actual = {
        row[0]: row[1:] for row in result.select("unique_id", "n", *COLUMNS).collect()
    }
    histories = load_training_histories(data_dir, 0)
    assert actual.keys() == histories.keys()
    for name, y in histories.items():
        assert actual[name] == pytest.approx(
            (len(y), *reference_report(y.to_numpy(), 7)), abs=1e-6
        )
