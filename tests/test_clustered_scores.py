"""Tests that clustering by series pairs forecasts with actuals in a single shuffle."""

from tests.builders import PANEL_SCHEMA, day, create_df, get_physical_plan
from tiercast.operators import metrics

FORECAST_SCHEMA = "unique_id string, ds date, y_hat double, cutoff date"


def test_clustered_pairs_match_join_with_single_shuffle(spark, spread_out):
    forecasts = [
        (series_id, day(t), 1.5, day(c))
        for series_id in "ab"
        for c in (0, 2)
        for t in range(c, c + 4)
    ]
    forecasts += [forecasts[0], ("a", day(1), 7.0, day(0)), ("a", day(6), None, day(2))]
    forecasts += [
        (None, day(1), 1.0, day(0)),
        ("a", None, 1.0, day(0)),
        ("new", day(1), 1.0, day(0)),
    ]
    actuals = [
        ("a", day(t), None if t == 3 else t / 2) for t in (-1, 0, 1, 2, 2, 3, 4, 6, 9)
    ]
    actuals += [
        ("b", day(2), 4.0),
        ("old", day(1), 2.0),
        (None, day(1), 2.0),
        ("a", None, 2.0),
    ]
    input_dfs = create_df(spark, forecasts, FORECAST_SCHEMA), create_df(
        spark, actuals, PANEL_SCHEMA
    )

    clustered_df = metrics.scorable_pairs(*input_dfs, clustered=True)
    joined_df = metrics.scorable_pairs(*input_dfs)
    assert (
        get_physical_plan(clustered_df.groupBy("unique_id").count()).count("Exchange")
        == 1
    )
    clustered_rows = sorted(clustered_df.collect())
    assert len(clustered_rows) == 8 and clustered_rows == sorted(joined_df.collect())
