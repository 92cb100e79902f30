"""Tests for demand pattern classification and ABC revenue tiers."""

import pytest

from tests.builders import create_df, get_physical_plan
from tiercast.operators.segments import classify_demand_patterns, assign_revenue_tiers

REVENUE_SCHEMA = "unique_id int, revenue double"


def test_classifies_all_demand_patterns_including_threshold_values(spark):
    cases = [
        ([0, 0, 2, None, 2, 0], (2, 1.0, 0.0, "smooth")),
        ([1, 9], (2, 1.0, 0.64, "erratic")),
        ([3, 17], (2, 1.0, 0.49, "erratic")),
        ([2, -1, 0, 2], (2, 2.0, 0.0, "intermittent")),
        ([1] * 24 + [0] * 8 + [1], (25, 1.32, 0.0, "intermittent")),
        ([1, 0, 9], (2, 1.5, 0.64, "lumpy")),
        ([0, None, -3], (0, None, None, "none")),
    ]
    rows = [
        (k, units, [None] + [0.5] * (len(units) - 1))
        for k, (units, _) in enumerate(cases)
    ]
    sales_df = create_df(
        spark, rows, "unique_id int, units array<long>, prices array<double>"
    )
    actual = sorted(classify_demand_patterns(sales_df).collect())
    assert [row[1:5] for row in actual] == [expected for _, expected in cases]
    assert [row.revenue for row in actual] == [2, 4.5, 8.5, 0.5, 12, 4.5, -1.5]


def test_tied_revenues_get_same_cumulative_share_without_global_window(
    spark, spread_out
):
    revenues = (
        [float(k % 97) for k in range(900)] + [0.1 + 0.2, 0.3, -5.0] + [40.0] * 500
    )
    tiers_df = assign_revenue_tiers(
        create_df(spark, list(enumerate(revenues)), REVENUE_SCHEMA)
    )
    assert "SinglePartition" not in get_physical_plan(
        tiers_df
    ) and "Broadcast" not in get_physical_plan(tiers_df)

    total = sum(value for value in revenues if value > 0)
    rows = sorted(tiers_df.collect())
    assert len(rows) == len(revenues) and rows[900].share_above == rows[901].share_above
    for row in rows:
        share = (
            sum(value for value in revenues if round(value, 4) > row.revenue) / total
        )
        tier = "A" if share < 0.8 else "B" if share < 0.95 else "C"
        assert row[2:] == (
            (pytest.approx(share), tier) if row.revenue > 0 else (None, "C")
        )


@pytest.mark.parametrize(
    ("revenues", "tiers"), [([80.0, 15.0, 5.0], "ABC"), ([0.0, -1.0], "CC"), ([], "")]
)
def test_share_at_threshold_is_assigned_to_lower_tier(spark, revenues, tiers):
    rows = assign_revenue_tiers(
        create_df(spark, list(enumerate(revenues)), REVENUE_SCHEMA)
    ).collect()
    assert "".join(row.tier for row in sorted(rows)) == tiers
