"""Regression tests for the physical plan properties that queries need in order to scale."""

import datetime as dt
from unittest.mock import Mock

import pytest
from tiercast.operators import metrics, sales
from tiercast.operators.forecast import forecast_paths
from tiercast.operators.hierarchy import RETAIL_HIERARCHY, aggregate_hierarchy
from tiercast.plans import stages
from tiercast.queries import (
    backtesting,
    evaluation,
    hierarchy,
    preparation,
    reconciliation,
)
from tiercast.queries.defaults import make_daily_settings
from tiercast.runtime import materialize
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_table, read_tables, write_table

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_long_sales_has_no_shuffle_after_explode(spark, odd_dir, plan):
    above_explode, _ = plan(
        sales.long_sales(*read_retail_inputs(spark, odd_dir, "parquet"))
    ).split("Generate posexplode")
    assert "Exchange" not in above_explode


def test_all_levels_are_summed_in_one_partial_aggregate(spark, odd_dir, plan):
    tables = read_tables(spark, odd_dir, "daily_series", "series_attributes")
    plan_text = plan(aggregate_hierarchy(*tables, RETAIL_HIERARCHY))
    above_expand, _ = plan_text.split("Expand")
    assert above_expand.count("Exchange") == 1 and "partial_sum" in above_expand
    assert plan_text.count("FileScan") == 2


@pytest.mark.parametrize(
    ("model", "python_passes", "shuffles"),
    [
        ("Naive", 0, 1),
        ("SeasonalNaive", 0, 1),
        ("CrostonClassic", 0, 2),
        ("AutoETS", 1, 2),
        ("AutoTheta", 1, 2),
        ("SeasonalExponentialSmoothingOptimized", 1, 2),
        ("AutoARIMA", 2, 2),
    ],
)
def test_candidates_are_fitted_once_and_not_shuffled(
    spark, odd_dir, plan, model, python_passes, shuffles
):
    plan_text = plan(
        forecast_paths(
            read_table(spark, odd_dir, "daily_series"), make_daily_settings(model)
        )
    )
    assert (plan_text.count("EvalPython"), plan_text.count("Exchange")) == (
        python_passes,
        shuffles,
    )


def test_max_series_filters_prices_before_first_shuffle(
    spark, odd_dir, plan, tmp_path, monkeypatch
):
    write_spy = Mock(wraps=stages.write_table)
    monkeypatch.setattr(stages, "write_table", write_spy)
    stages.prepare_sales(
        spark, odd_dir, str(tmp_path), max_series=2, input_format="parquet"
    )
    _, below_filter = plan(write_spy.call_args.args[0]).split("LeftSemi")
    above_scan, scan, *_ = below_filter.split("FileScan")
    assert "Exchange" not in above_scan and "sell_price" in scan


def test_scoring_pushes_down_forecast_period_filter(spark, odd_dir, plan):
    tables = read_tables(spark, odd_dir, "issued_forecasts", "daily_series")
    assert "GreaterThanOrEqual(ds,2024-02-01)" in plan(
        metrics.scorable_pairs(*tables), "formatted"
    )


def test_top_n_limit_is_applied_before_shuffle_by_store(spark, odd_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        evaluation.worst_series_per_store(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.series_dimension,
        preparation.fill_panel_gaps,
        hierarchy.node_catalog,
        hierarchy.aggregate_custom_specs,
        backtesting.backtest_cutoffs,
        backtesting.rolling_origin_backtest,
        evaluation.metrics_by_fold,
        evaluation.metrics_by_level,
        evaluation.weighted_rmsse,
        evaluation.forecast_coverage,
        reconciliation.reconcile_top_down,
    ],
)
def test_plan_has_no_cross_join_broadcast_or_single_partition(
    spark, odd_dir, plan, query
):
    plan_text = plan(query(spark, odd_dir))
    for operator in ("Cartesian", "NestedLoop", "BroadcastExchange", "SinglePartition"):
        assert operator not in plan_text
