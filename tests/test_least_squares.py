"""Tests that least-squares reconciliation steps do not reshuffle the partitioned series."""

from unittest.mock import Mock

from tests.builders import get_physical_plan
from tiercast.operators import least_squares
from tiercast.queries import reconciliation


def test_solver_step_shuffles_nodes_but_not_series(
    spark, odd_dir, spread_out, monkeypatch
):
    checkpoint_spy = Mock(wraps=least_squares.checkpoint)
    monkeypatch.setattr(least_squares, "checkpoint", checkpoint_spy)
    reconciliation.reconcile_least_squares(spark, odd_dir)
    plan = get_physical_plan(checkpoint_spy.call_args_list[-2].args[0])
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2 * least_squares.STEPS_PER_CHECKPOINT
    assert not any("above" in line for line in exchanges)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
