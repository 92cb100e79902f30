"""Compare approximate and numerically solved results with exact brute-force references."""

import math

import numpy as np
import pytest

from tests.builders import create_daily_panel, day, create_df, read_distinct
from tests.compare import connect
from tiercast.operators import selection
from tiercast.queries import evaluation, preparation, reconciliation
from tiercast.queries.hierarchy_sql import SUMMING_MATRIX_SQL
from tiercast.queries.reconciliation_sql import COHERENCE_GAPS_SQL
from tiercast.sources.tables import SCHEMAS


@pytest.mark.parametrize("salted", [False, True])
def test_least_squares_reconciliation_matches_dense_solve(
    spark, data_dir, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr("tiercast.operators.salting.MIN_MEMBERS_PER_SALT", 5)
    with connect(data_dir) as conn:
        entries, base = (
            conn.sql(sql).df() for sql in (SUMMING_MATRIX_SQL, COHERENCE_GAPS_SQL)
        )
    matrix = (
        entries.pivot(index="unique_id", columns="bottom_id", values="weight")
        .fillna(0)
        .values
    )
    base = base.pivot(index="unique_id", columns="ds", values="base").values
    weighted = matrix.T / matrix.sum(axis=1)
    expected = matrix @ np.linalg.solve(weighted @ matrix, weighted @ base)

    reconciled = reconciliation.reconcile_least_squares(spark, data_dir).toPandas()
    actual = reconciled.pivot(index="unique_id", columns="ds")
    np.testing.assert_allclose(actual["base"], base, atol=1e-7)
    np.testing.assert_allclose(actual["y_hat"], expected, rtol=0, atol=1e-3)


def test_ensemble_weights_are_no_worse_than_grid_search(spark, data_dir):
    candidates = read_distinct(data_dir, "candidate_forecasts")
    models = sorted(set(candidates.model))
    points = (
        candidates[candidates.ds < candidates.cutoff.max()]
        .pivot(index=["unique_id", "cutoff", "ds"], columns="model", values="y_hat")
        .reset_index()
        .merge(read_distinct(data_dir, "daily_series"))
        .dropna()
        .merge(read_distinct(data_dir, "series_attributes"))
    )
    grid = (
        np.array([(a, b, 50 - a - b) for a in range(51) for b in range(51 - a)]).T / 50
    )

    weights = (
        evaluation.ensemble_weights(spark, data_dir).toPandas().sort_values("model")
    )
    assert set(weights.store_id) == set(points.store_id)
    for store, rows in weights.groupby("store_id"):
        store_points = points[points.store_id == store]
        errors = store_points[["y"]].to_numpy() - store_points[models].to_numpy()
        blend_mse = ((errors @ rows.weight) ** 2).mean()
        assert list(rows.model) == models and set(rows.n_points) == {len(store_points)}
        assert rows.weight.min() >= 0 and rows.weight.sum() == pytest.approx(1)
        assert list(rows.model_mse) == pytest.approx((errors**2).mean(axis=0))
        assert rows.blend_mse.iloc[0] == pytest.approx(blend_mse, abs=1e-9)
        assert blend_mse <= ((errors @ grid) ** 2).mean(axis=0).min() * 1.00001 + 1e-9


def test_blend_weights_supports_many_models(spark):
    # Each model has the same error on a different day, so the optimal weights are equal.
    rows = [
        ("a", day(t), 5.0 + (t == k), day(0), f"m{k}")
        for k in range(40)
        for t in range(40)
    ]
    rows.append(("a", day(40), 0.0, day(40), "m0"))
    candidates = create_df(spark, rows, SCHEMAS["candidate_forecasts"])
    series = create_df(spark, [("a", "north")], "unique_id string, store_id string")
    actuals = create_daily_panel(spark, {"a": [5.0] * 40})
    weights = selection.blend_weights(candidates, actuals, series, "store_id").collect()
    assert [row.weight for row in weights] == pytest.approx([1 / 40] * 40)


def test_approx_error_quantiles_have_rank_error_within_half_percent(spark, data_dir):
    joined = (
        read_distinct(data_dir, "issued_forecasts")
        .merge(read_distinct(data_dir, "daily_series"))
        .dropna()
        .merge(read_distinct(data_dir, "series_attributes"), how="left")
    )
    errors = (joined.y - joined.y_hat).abs()
    groups = {
        "<...>": errors,
        **dict(iter(errors.groupby(joined.store_id.fillna("<null>")))),
    }

    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s, p) for s in groups for p in (50, 90, 99)
    )
    for store, percentile, n, estimate in rows:
        sorted_errors = sorted(groups[store])
        min_rank = max(math.floor((percentile - 0.5) * n / 100), 1)
        max_rank = min(math.ceil((percentile + 0.5) * n / 100) + 1, n)
        assert n == len(sorted_errors)
        assert sorted_errors[min_rank - 1] <= estimate <= sorted_errors[max_rank - 1]


def test_active_series_estimates_are_close_to_exact_counts(spark, data_dir):
    with connect(data_dir) as conn:
        counts = conn.sql("""
            SELECT coalesce(store_id, '<...>'), coalesce(week::VARCHAR, '<...>'),
                count(DISTINCT (item_id, store_id))
            FROM till_scans
            JOIN (SELECT date, min(date) OVER (PARTITION BY wm_yr_wk) AS week FROM retail_calendar)
                ON date = sold_at::DATE
            WHERE item_id IS NOT NULL AND units > 0 GROUP BY CUBE (store_id, week)
        """).fetchall()
    estimates = preparation.approx_active_series(spark, data_dir).collect()
    expected = {row[:2]: row[2] for row in counts}
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(expected, rel=0.03)
