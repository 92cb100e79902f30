"""Tests for outlier cleaning against a brute-force rolling median reference."""

import datetime as dt
import random
from statistics import median

import pytest

from tests.builders import (
    PANEL_SCHEMA,
    create_daily_panel,
    day,
    create_df,
    get_physical_plan,
)
from tests.compare import assert_same_rows
from tiercast.operators.outliers import OutlierRule, clean_outliers


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    choices = [None, 900.0, -300.0, *(20 + k / 4 for k in range(25))]
    keys = [
        (series_id, day(t))
        for series_id in ("a", "A")
        for t in range(400)
        if not 150 < t < 200
    ]
    return {key: rng.choice(choices) for key in keys if rng.random() < 0.85}


def create_panel_with_duplicates(spark, values):
    rows = [(*key, y) for key, y in values.items()]
    return create_df(spark, rows + rows[::3], PANEL_SCHEMA)


@pytest.mark.parametrize("rule", [OutlierRule(), OutlierRule("D", 1, 5, 2, 1.5)])
def test_matches_brute_force_with_gaps_nulls_and_duplicates(spark, values, rule):
    expected = []
    for (series_id, ds), y in values.items():
        lags = [rule.season_length * (k + 1) for k in range(rule.n_seasons)]
        history = [values.get((series_id, ds - dt.timedelta(lag))) for lag in lags]
        history, baseline, mad, clipped = (
            [value for value in history if value is not None],
            None,
            None,
            y,
        )
        if len(history) >= rule.min_values:
            baseline = median(history)
            mad = median(abs(value - baseline) for value in history)
        if mad and y is not None:
            clipped = median(
                [baseline - rule.n_spreads * mad, y, baseline + rule.n_spreads * mad]
            )
        expected.append((series_id, ds, y, baseline, mad, clipped))
    assert sorted(
        clean_outliers(create_panel_with_duplicates(spark, values), rule).collect()
    ) == sorted(expected)
    assert sum(row[2] != row[-1] for row in expected) > 20


def test_result_is_independent_of_future_data_and_other_series(spark, values):
    panel = create_panel_with_duplicates(spark, values)
    predicate = f"unique_id = 'a' AND ds < '{day(300)}'"
    assert_same_rows(
        clean_outliers(panel.filter(predicate)), clean_outliers(panel).filter(predicate)
    )


def test_intermittent_demand_is_not_clipped(spark):
    cleaned_df = clean_outliers(
        create_daily_panel(spark, {"rare": [0.0] * 99 + [50.0]})
    )
    assert max(cleaned_df.collect()) == ("rare", day(99), 50.0, 0.0, 0.0, 50.0)


def test_plan_shuffles_only_blocks_and_has_no_python_udfs(spark, values):
    plan = get_physical_plan(
        clean_outliers(create_panel_with_duplicates(spark, values))
    )
    assert "Exchange" not in plan.split("Generate")[0] and "Python" not in plan


def test_rule_rejects_min_values_greater_than_n_seasons():
    with pytest.raises(ValueError, match="min_values"):
        OutlierRule(n_seasons=4, min_values=6)
