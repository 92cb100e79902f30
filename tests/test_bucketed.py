"""Tests for backtesting on a bucketed panel."""

import pandas as pd
import pytest

from tests.builders import list_data_files, read_distinct, load_training_histories
from tiercast.operators.backtest import training_folds
from tiercast.operators.forecast import forecast
from tiercast.plans import bucketed_backtest
from tiercast.queries import backtesting
from tiercast.runtime import materialize
from tiercast.sources.bucketed import read_bucketed
from tiercast.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bucketed") / "the buyer's panel")
    for n_buckets in (3, 5):
        bucketed_backtest.write_bucketed_panel(
            read_table(spark, odd_dir, "daily_series"), path, n_buckets
        )
    return path


def test_each_series_is_sorted_within_its_bucket_file(spark, odd_dir, stored):
    panel = read_bucketed(spark.newSession(), stored)
    bucket_by_series = dict(
        panel.rows.select("unique_id", panel.bucket()).distinct().collect()
    )
    rows_by_bucket = {
        int(f.name.split("_")[-1][:5]): pd.read_parquet(f)
        for f in list_data_files(stored)
    }
    assert panel.n_buckets == 5 and len(rows_by_bucket) == len(list_data_files(stored))
    assert sum(map(len, rows_by_bucket.values())) == len(
        read_distinct(odd_dir, "daily_series")
    )
    for bucket, rows in rows_by_bucket.items():
        assert {bucket_by_series[series_id] for series_id in rows.unique_id} == {bucket}
        assert rows.sort_values(["unique_id", "ds"]).index.is_monotonic_increasing
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_scores_match_brute_force(spark, data_dir):
    daily = read_distinct(data_dir, "daily_series")
    actuals = daily.set_index(["unique_id", pd.to_datetime(daily.ds)]).y.sort_index()
    result = backtesting.backtest_bucketed_panel(spark, data_dir)
    scores = {row[:2]: row[3:] for row in result.collect()}
    for lag in (28, 35):
        for series_id, history in load_training_histories(data_dir, lag).items():
            y_hat = (
                list(history.iloc[-7:]) * 4
                if len(history) >= 7
                else [history.iloc[-1]] * 28
            )
            forecast_dates = pd.date_range(history.index[-1], periods=29)[1:]
            errors = (actuals[series_id].reindex(forecast_dates) - y_hat).dropna().abs()
            scale = actuals[series_id][
                : history.index[-1]
            ].diff().abs().mean() or float("nan")
            metrics = errors.mean(), (errors**2).mean() ** 0.5, errors.mean() / scale
            metrics = [
                None if pd.isna(value) else pytest.approx(value) for value in metrics
            ]
            assert scores.pop((lag, series_id)) == (
                len(actuals[series_id]),
                len(errors),
                *metrics,
            )
    assert not scores


def test_rejects_directory_without_bucket_metadata(spark, odd_dir):
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, odd_dir)
