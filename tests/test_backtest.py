"""Tests for training cutoffs, backtest preparation (stage 3) and fold output directories."""

import datetime as dt

import pandas as pd
import pytest

from tests.builders import create_daily_panel
from tiercast.operators.backtest import fold_sizes
from tiercast.plans import stages


@pytest.mark.parametrize(
    ("days", "freq", "lag", "train_end", "rows"),
    [
        (10, "D", 0, dt.date(2024, 1, 10), 10),
        (10, "D", 9, dt.date(2024, 1, 1), 1),
        (10, "D", 10, None, 0),
        (92, "M", 1, dt.date(2024, 2, 29), 60),
        (92, "MS", 1, dt.date(2024, 3, 1), 61),
        (92, "W", 1, dt.date(2024, 3, 24), 84),
    ],
)
def test_train_end_aligns_with_frequency(spark, days, freq, lag, train_end, rows):
    fold = fold_sizes(
        create_daily_panel(spark, {"a": [1.0] * days}), [freq], [lag]
    ).first()
    assert (fold.train_end, fold.train_rows) == (train_end, rows)


@pytest.mark.parametrize(
    ("freq", "lags"), [("D", [3, -1]), ("D", []), ("fortnight", [1])]
)
def test_rejects_invalid_freq_or_lags_before_reading(spark, tmp_path, freq, lags):
    with pytest.raises(ValueError):
        stages.prepare_backtest(
            spark, "nowhere", str(tmp_path), str(tmp_path), freq, lags
        )


def test_does_not_overwrite_unrelated_files_in_output_path(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    panel_path = f"{odd_dir}/daily_series.parquet"
    with pytest.raises(FileExistsError, match="notes.txt"):
        stages.prepare_backtest(
            spark, panel_path, str(tmp_path / "train"), str(tmp_path), "D", [1]
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"
