"""Tests that model fitting batches series into a small number of large Spark tasks."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.builders import create_daily_panel, day, get_physical_plan
from tiercast.operators.forecast import forecast_paths
from tiercast.operators.model_states import fit_states
from tiercast.plans.model_store import ModelStore
from tiercast.queries.defaults import make_daily_settings
from tiercast.runtime import get_fitting_task_count, override_session_settings


@pytest.fixture
def panel(spark):
    """Yield a two-series panel in a session with many more shuffle partitions than cores."""
    with override_session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield create_daily_panel(
            spark, {"flat": [2.0] * 40, "jump": [2.0] * 20 + [9.0] * 20}
        )


def count_fitting_tasks(df):
    udf_subplan = get_physical_plan(df).split("EvalPython")[1]
    return int(
        re.search(r"Exchange hashpartitioning\(unique_id#\d+, (\d+)\)", udf_subplan)[1]
    )


@pytest.mark.parametrize(
    ("partitions", "tasks"), [(1, 2), (16, 2), (30, 4), (800, 100)]
)
def test_task_count_is_multiple_of_cores_and_scales_with_partitions(
    spark, partitions, tasks
):
    with override_session_settings(
        spark, {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        assert get_fitting_task_count(spark) == tasks


def test_fit_states_uses_large_tasks_unless_n_partitions_is_set(panel):
    settings = make_daily_settings("AutoETS")
    assert count_fitting_tasks(fit_states(panel, settings)) == 4
    assert (
        count_fitting_tasks(fit_states(panel, replace(settings, n_partitions=7))) == 7
    )


@pytest.mark.parametrize("model", ["Theta", "Holt", "AutoETS"])
def test_forecast_paths_uses_large_tasks(panel, model):
    assert count_fitting_tasks(forecast_paths(panel, make_daily_settings(model))) == 4


def test_refresh_refits_stale_models_in_large_tasks(spark, panel, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    is_train = panel.ds < day(20)
    store.fit(panel.filter(is_train), make_daily_settings("AutoETS"))
    store.table.upsert = Mock()
    verdicts = store.refresh(panel.filter(~is_train), panel).select(
        "unique_id", "verdict"
    )
    assert dict(verdicts.collect()) == {"flat": "sound", "jump": "biased"}
    assert count_fitting_tasks(store.table.upsert.call_args.args[0]) == 4
