"""Tests for report queries on small tables with hand-calculated expected results."""

import math

import pytest

from tests.builders import create_daily_panel, day, create_df
from tiercast.operators import selection
from tiercast.queries import evaluation, reconciliation
from tiercast.sources.tables import SCHEMAS, table_path

TOTAL = "<...>_<...>_<...>_<...>_<...>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a 42-day dataset (a alternates 9, 11; b alternates 28, 32) and return its directory.

    Forecasts at the day 28 cutoff are 12 for a (28 days) and 30 for b (two days). Forecasts at the
    day 40 cutoff are 10 for a (two days) and 5 for an unknown series c (one day).
    """
    issued = [("a", day(t), 12.0, day(28)) for t in range(28, 56)]
    issued += [("b", day(t), 30.0, day(28)) for t in (28, 29)]
    issued += [("a", day(t), 10.0, day(40)) for t in (40, 41)] + [
        ("c", day(40), 5.0, day(40))
    ]
    predictions = {
        ("low", "a"): 8.0,
        ("high", "a"): 13.0,
        ("low", "b"): 20.0,
        ("high", "b"): 30.0,
    }
    candidates = [
        (series_id, day(t), y, day(t), model)
        for (model, series_id), y in predictions.items()
        for t in (28, 40)
    ]
    candidates.append(("a", day(29), 11.0, day(28), "low"))
    rows_by_table = {
        "issued_forecasts": issued,
        "candidate_forecasts": candidates,
        "series_attributes": [
            (name, name, "dept", "cat", "store", "state") for name in "ab"
        ],
    }
    dataset_dir = str(tmp_path_factory.mktemp("by_hand"))
    tables = {
        name: create_df(spark, table, SCHEMAS[name])
        for name, table in rows_by_table.items()
    }
    tables["daily_series"] = create_daily_panel(
        spark, {"a": [9, 11] * 21, "b": [28, 32] * 21}
    )
    for name, table in tables.items():
        table.write.parquet(table_path(dataset_dir, name))
    return dataset_dir


def test_weighted_rmsse(spark, folder):
    rows = evaluation.weighted_rmsse(spark, folder).collect()
    scores_by_level = {
        row.level: (row.mean_rmsse, row.wrmsse) for row in rows if row.cutoff == day(28)
    }
    # a has errors of 3 and 1 and a naive error of 2; b has error 2, naive error 4 and 3x the revenue.
    rmsse_a = math.sqrt(5 / 4)
    rmsse_b = math.sqrt(4 / 16)
    assert scores_by_level[5] == pytest.approx(
        ((rmsse_a + rmsse_b) / 2, (rmsse_a + 3 * rmsse_b) / 4)
    )
    # The total is 37, 43, ... and is forecast as 42 on two days and as 12 on twelve.
    rmsse_total = math.sqrt((5**2 + 1**2 + 6 * 25**2 + 6 * 31**2) / 14 / 6**2)
    assert scores_by_level[11] == pytest.approx((rmsse_total, rmsse_total))


def test_intervals(spark, folder):
    rows = (
        evaluation.forecast_intervals(spark, folder)
        .filter(f"ds = '{day(40)}'")
        .collect()
    )
    # The half-width is the 12th smallest of 12 prior absolute errors, since ceil(13 * 0.9) = 12.
    expected = [
        ("a", day(40), 10, 12, 3, 7, 13),
        ("c", day(40), 5, 0, None, None, None),
    ]
    assert sorted(rows) == expected


def test_coverage(spark, folder):
    assert sorted(evaluation.forecast_coverage(spark, folder).collect()) == [
        (day(28), "a", 28, 0, "complete"),
        (day(28), "b", 2, 0, "partial"),
        (day(40), "a", 2, 0, "partial"),
        (day(40), "b", 0, 0, "missing"),
        (day(40), "c", 1, 0, "unexpected"),
    ]


def test_revisions(spark, folder):
    assert evaluation.forecast_revisions(spark, folder).collect() == [
        ("a", day(40), 2, 0, 2, 2, 2)
    ]


def test_value_added(spark, folder):
    # The season length is odd, so seasonal naive is out of phase in week one and exact in week two.
    a, b = sorted(evaluation.forecast_value_added(spark, folder).collect())
    assert a[1:] == pytest.approx(
        (16, (14 * 2 + 2 * 1) / 16, (7 + 2) * 2 / 16, 30 / 18)
    )
    assert b[1:] == (2, 2, 4, 0.5)


def test_leaderboard(spark, folder):
    # The day forecast only by "low" is excluded. The remaining actuals are 9 for a and 28 for b.
    high, low = sorted(evaluation.model_leaderboard(spark, folder).collect())
    assert high[1:] == pytest.approx((4, 3, math.sqrt((16 + 4) / 2), 6 / 37, 1, 1))
    assert low[1:] == pytest.approx((4, 4.5, math.sqrt((1 + 64) / 2), 9 / 37, 1, 2))


def test_leaderboard_supports_any_number_of_models(spark):
    rows = [("a", day(0), float(k), day(0), f"source {k}") for k in range(40)]
    candidates_df = create_df(spark, rows, SCHEMAS["candidate_forecasts"])
    leaderboard = selection.leaderboard(
        candidates_df, create_daily_panel(spark, {"a": [0]})
    ).collect()
    assert {row.model: row.place for row in leaderboard} == {
        f"source {k}": k + 1 for k in range(40)
    }


def test_best_model_forecast(spark, folder):
    rows = sorted(evaluation.best_model_forecast(spark, folder).collect())
    assert rows == [("a", day(40), 8, "low", 0.5), ("b", day(40), 30, "high", 2)]


def test_top_down_reconciliation(spark, folder):
    rows = (
        reconciliation.reconcile_top_down(spark, folder)
        .filter(f"ds = '{day(42)}'")
        .collect()
    )
    forecasts = {row.unique_id: row.y_hat for row in rows}
    # A week earlier the total was 43, and a accounts for 25% of revenue over the last four weeks.
    assert forecasts[TOTAL] == pytest.approx(43)
    assert forecasts["a_<...>_<...>_store_<...>"] == pytest.approx(43 / 4)
    assert forecasts["b_<...>_<...>_<...>_<...>"] == pytest.approx(43 * 3 / 4)
