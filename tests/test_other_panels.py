"""Integration tests for operators on panels other than daily retail revenue."""

import datetime as dt
import re
from pathlib import Path

import pandas as pd
import pytest

from tests.builders import create_df
from tiercast.operators.backtest import training_folds
from tiercast.operators.forecast import ForecastSettings, forecast
from tiercast.operators.hierarchy import Hierarchy, aggregate_hierarchy
from tiercast.operators.metrics import score
from tiercast.runtime import materialize
from tiercast.sources.tables import read_tables


@pytest.mark.parametrize(
    ("freq", "season_length", "time_type"),
    [("h", 24, "timestamp_ntz"), ("ME", 12, "date")],
)
def test_backtest_has_zero_error_on_periodic_series(
    spark, freq, season_length, time_type
):
    times = pd.date_range(dt.date(2024, 3, 8), periods=4 * season_length, freq=freq)
    rows = [
        (series_id, time, scale * (1 + k % season_length))
        for series_id, scale in (("north", 1.0), ("south", 2.5))
        for k, time in enumerate(times.date if time_type == "date" else times)
    ]
    panel = create_df(spark, rows, f"unique_id string, ds {time_type}, y double")
    series_df = create_df(
        spark, [("north", 1), ("south", 2)], "unique_id string, gate int"
    )

    hierarchy = Hierarchy.from_spec([["gate"]], attributes=["gate"])
    nodes_df = materialize(aggregate_hierarchy(panel, series_df, hierarchy), "nodes")
    train_df = training_folds(nodes_df, freq, [5])[5]
    forecasts_df = forecast(
        train_df, ForecastSettings("AutoETS", 8, freq, season_length)
    )
    scores = {
        row.unique_id: row for row in score(forecasts_df, nodes_df, train_df).collect()
    }

    assert set(scores) == {"1", "2", "<...>"}
    assert scores["<...>"].abs_actual == 3.5 * 5 * (season_length - 2)
    for row in scores.values():
        assert (row.n_pairs, row.mase) == (5, pytest.approx(0, abs=1e-9))


def test_readme_example_runs(spark, odd_dir, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    panel, series_df = read_tables(spark, odd_dir, "daily_series", "series_attributes")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"panel": panel, "series": series_df})
    assert "median" in capsys.readouterr().out
