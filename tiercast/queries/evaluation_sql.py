"""DuckDB reference SQL for the evaluation queries."""

from tiercast.queries.common_sql import (
    ACTUALS_CTE,
    ERROR_METRIC_EXPRS,
    ISSUED_FORECASTS_CTE,
    NODE_FORECASTS_CTE,
    FORECAST_ACTUAL_PAIRS_CTE,
    WHOLESALE_NODES_CTE,
    explode_to_nodes,
)

_CHANGES_CTE = """changes AS (
    SELECT *, abs(y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds)) AS change FROM actuals
)"""

_SCORES_CTE = f"""{FORECAST_ACTUAL_PAIRS_CTE}, {_CHANGES_CTE},
scales AS (
    SELECT unique_id, avg(change) AS scale FROM changes
    WHERE ds < (SELECT min(cutoff) FROM issued) GROUP BY unique_id
),
scores AS (
    SELECT unique_id, {ERROR_METRIC_EXPRS}
    FROM pairs LEFT JOIN scales USING (unique_id) GROUP BY unique_id
)"""

_WAPE_EXPR = "sum(abs(e)) / nullif(sum(abs(y)), 0) AS wape"

_CANDIDATES_CTE = (
    "candidates AS (SELECT DISTINCT * FROM candidate_forecasts WHERE y_hat IS NOT NULL)"
)

_ACTUALS_AND_FORECASTS_CTE = """stacked AS (
    SELECT unique_id, ds, y, 'actual' AS type, NULL::DATE AS cutoff FROM daily_series
    UNION SELECT unique_id, ds, y_hat, 'forecast', cutoff FROM issued_forecasts
)"""

SERIES_METRICS_SQL = f"WITH {_SCORES_CTE} SELECT * FROM scores"

METRICS_SUMMARY_SQL = f"""
WITH {_SCORES_CTE},
ordered AS (
    SELECT metric, list(value ORDER BY value) AS v, count(*) AS n, sum(value) / n AS mean
    FROM (UNPIVOT scores ON COLUMNS(* EXCLUDE unique_id) INTO NAME metric VALUE value)
    GROUP BY metric
),
summary AS (
    SELECT 'median' AS agg, map(list(metric), list((v[(n + 1) // 2] + v[n // 2 + 1]) / 2)) AS m
    FROM ordered
    UNION ALL SELECT 'mean', map(list(metric), list(mean)) FROM ordered
)
SELECT m['mse'] AS mse, m['mae'] AS mae, m['rmse'] AS rmse, m['mape'] AS mape,
    m['smape'] AS smape, m['wape'] AS wape, m['mase'] AS mase, m['rmsse'] AS rmsse, agg
FROM summary
"""

FORECAST_ERRORS_SQL = f"""
WITH {ACTUALS_CTE}, {ISSUED_FORECASTS_CTE}
SELECT unique_id, cutoff, ds, (ds - cutoff + 1)::INT AS step, y, y_hat, y - y_hat AS err,
    abs(err) / abs(y) AS ape, abs(err) / (abs(y) + abs(y_hat)) AS sape
FROM issued JOIN actuals USING (unique_id, ds)
"""

NAIVE_SCALES_SQL = f"""
WITH {ACTUALS_CTE}, {_CHANGES_CTE}
SELECT unique_id, avg(change) AS scale, avg(change * change) AS squared_scale
FROM changes GROUP BY unique_id
"""

VINTAGE_METRICS_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE}, {_CHANGES_CTE},
scales AS (
    SELECT unique_id, cutoff, avg(change) AS scale
    FROM changes JOIN (SELECT DISTINCT cutoff FROM issued) ON ds < cutoff GROUP BY ALL
)
SELECT cutoff, unique_id, scale, avg(e * e) AS mse, avg(abs(e)) AS mae, sqrt(mse) AS rmse,
    avg(abs(e) / greatest(abs(y), 1)) AS mape,
    avg(abs(e) / greatest(abs(y) + abs(y_hat), 1)) AS smape, {_WAPE_EXPR},
    mae / nullif(scale, 0) AS mase, rmse / nullif(scale, 0) AS rmsse
FROM pairs LEFT JOIN scales USING (unique_id, cutoff) GROUP BY cutoff, unique_id, scale
"""

LEVEL_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE},
node_pairs AS (
    SELECT level, node, sum(y) - sum(y_hat) AS e, sum(y) AS y
    FROM {explode_to_nodes("pairs LEFT JOIN series_attributes USING (unique_id)")}
    GROUP BY level, node, cutoff, ds
),
nodes AS (SELECT level, avg(abs(e)) AS mae, {_WAPE_EXPR} FROM node_pairs GROUP BY level, node)
SELECT level, count(*) AS n_nodes, avg(mae) AS mean_mae, median(mae) AS median_mae,
    avg(wape) AS mean_wape, median(wape) AS median_wape
FROM nodes GROUP BY level
"""

HORIZON_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE}
SELECT coalesce(cat_id, '<null>') AS cat_id, (ds - cutoff + 1)::INT AS step, count(*) AS n_pairs,
    avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {_WAPE_EXPR}
FROM pairs LEFT JOIN series_attributes USING (unique_id) GROUP BY ALL
"""

EVENT_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE},
events AS (
    SELECT DISTINCT date, unnest([event_type_1, event_type_2]) AS type FROM retail_calendar
)
SELECT coalesce(store_id, '<null>') AS store_id, coalesce(type, 'none') AS event_type,
    count(*) AS n_pairs, avg(e) AS bias, avg(abs(e)) AS mae, {_WAPE_EXPR}
FROM pairs
LEFT JOIN series_attributes USING (unique_id)
LEFT JOIN events ON date = ds AND type IS NOT NULL
GROUP BY ALL
"""

WEIGHTED_RMSSE_SQL = f"""
WITH {ACTUALS_CTE}, {ISSUED_FORECASTS_CTE}, {WHOLESALE_NODES_CTE}, {NODE_FORECASTS_CTE},
errors AS (
    SELECT unique_id, cutoff, level, avg((y - y_hat) ^ 2) AS mse
    FROM node_forecasts JOIN wholesale_nodes USING (unique_id, level, ds) GROUP BY ALL
),
changes AS (
    SELECT unique_id, ds, y, y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds) AS change
    FROM wholesale_nodes
),
nodes AS (
    SELECT cutoff, level, mse, avg(change ^ 2) AS scale, sum(y) FILTER (ds >= cutoff - 28) AS weight
    FROM errors JOIN changes USING (unique_id)
    WHERE ds < cutoff GROUP BY unique_id, cutoff, level, mse
)
SELECT cutoff, level, count(*) AS n_nodes, avg(sqrt(mse / scale)) AS mean_rmsse,
    sum(weight * sqrt(mse / scale)) / sum(weight) AS wrmsse
FROM nodes WHERE scale > 1e-6 AND weight > 1e-6 GROUP BY ALL
"""

WORST_SERIES_SQL = f"""
WITH {_SCORES_CTE}
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY round(mase, 9) DESC, unique_id)::INT AS place,
    unique_id, mae, mase
FROM scores JOIN series_attributes USING (unique_id) WHERE isfinite(mase) QUALIFY place <= 10
"""

VALUE_ADDED_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE}
SELECT p.unique_id, count(*) AS n_pairs, avg(abs(e)) AS mae, avg(abs(p.y - b.y)) AS baseline_mae,
    mae / nullif(baseline_mae, 0) AS relative_mae
FROM pairs p JOIN actuals b ON b.unique_id = p.unique_id AND dayofweek(b.ds) = dayofweek(p.ds)
WHERE b.ds BETWEEN cutoff - 7 AND cutoff - 1 AND b.y IS NOT NULL GROUP BY p.unique_id
"""

COVERAGE_SQL = f"""
WITH {ISSUED_FORECASTS_CTE},
active AS (
    SELECT DISTINCT cutoff, unique_id, true AS active FROM daily_series
    JOIN (SELECT DISTINCT cutoff FROM issued) ON ds BETWEEN cutoff - 28 AND cutoff - 1
)
SELECT cutoff, unique_id, count(y_hat) AS n_values, count(ds) - n_values AS n_nulls,
    CASE WHEN active IS NULL THEN 'unexpected' WHEN n_values = 0 THEN 'missing'
        WHEN n_values = 28 THEN 'complete' ELSE 'partial' END AS status
FROM (SELECT * FROM issued FULL JOIN active USING (cutoff, unique_id))
GROUP BY cutoff, unique_id, active
"""

REVISIONS_SQL = """
WITH issued AS (SELECT DISTINCT * FROM issued_forecasts WHERE y_hat IS NOT NULL)
SELECT new.unique_id, new.cutoff, count(*) AS n_days,
    count(*) FILTER (new.y_hat > old.y_hat) AS n_up,
    count(*) FILTER (new.y_hat < old.y_hat) AS n_down,
    avg(abs(new.y_hat - old.y_hat)) AS mean_abs_revision,
    max(abs(new.y_hat - old.y_hat)) AS max_abs_revision
FROM issued new ASOF JOIN issued old
    ON old.unique_id = new.unique_id AND old.ds = new.ds AND new.cutoff > old.cutoff
GROUP BY ALL
"""

INTERVALS_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE},
errors AS (
    SELECT unique_id, list_sort(list(abs(e))) AS ordered FROM pairs
    WHERE ds < (SELECT max(cutoff) FROM issued) GROUP BY unique_id
)
SELECT unique_id, ds, y_hat, coalesce(len(ordered), 0) AS n_errors,
    if(n_errors >= 9, ordered[ceil(9 * (n_errors + 1) / 10)::INT], NULL) AS radius,
    y_hat - radius AS y_lo, y_hat + radius AS y_hi
FROM issued LEFT JOIN errors USING (unique_id)
WHERE cutoff = (SELECT max(cutoff) FROM issued) AND y_hat IS NOT NULL
"""

LEADERBOARD_SQL = f"""
WITH {ACTUALS_CTE}, {_CANDIDATES_CTE},
points AS (
    SELECT *, y - y_hat AS e FROM candidates JOIN actuals USING (unique_id, ds) WHERE y IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY unique_id, cutoff, ds)
        = (SELECT count(DISTINCT model) FROM candidate_forecasts)
),
winners AS (
    SELECT model FROM points GROUP BY unique_id, model
    QUALIFY avg(abs(e)) <= min(avg(abs(e))) OVER (PARTITION BY unique_id) + 1e-9
),
totals AS (
    SELECT model, count(*) AS n_points, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {_WAPE_EXPR}
    FROM points GROUP BY model
)
SELECT *, (SELECT count(*) FROM winners WHERE model = t.model) AS wins,
    (SELECT count(*) FROM totals WHERE mae < t.mae - 1e-9)::INT + 1 AS place
FROM totals t
"""

BEST_SOURCE_FORECAST_SQL = f"""
WITH {ACTUALS_CTE}, {_CANDIDATES_CTE},
records AS (
    SELECT unique_id, model, avg(abs(y - y_hat)) AS past_mae
    FROM candidates JOIN actuals USING (unique_id, ds)
    WHERE ds < (SELECT max(cutoff) FROM candidate_forecasts) GROUP BY ALL
),
latest AS (
    SELECT *, past_mae > min(past_mae) OVER (PARTITION BY unique_id) + 1e-9 AS beaten
    FROM candidates LEFT JOIN records USING (unique_id, model)
    WHERE cutoff = (SELECT max(cutoff) FROM candidate_forecasts)
)
SELECT unique_id, ds, y_hat, model, past_mae FROM latest
QUALIFY model = first(model) OVER (PARTITION BY unique_id ORDER BY beaten NULLS LAST, model)
"""

CHART_POINTS_SQL = f"""
WITH {_ACTUALS_AND_FORECASTS_CTE}
SELECT unique_id,
    row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC, type, cutoff DESC)::INT AS recency,
    ds, y, type, cutoff
FROM stacked QUALIFY recency <= 100
"""

SERIES_LOOKUP_SQL = f"""
WITH {_ACTUALS_AND_FORECASTS_CTE},
picked AS (
    SELECT row_number() OVER (ORDER BY unique_id) - 1 AS series_index, unique_id
    FROM (SELECT DISTINCT unique_id FROM daily_series)
    QUALIFY series_index IN (0, count(*) OVER () // 2, count(*) OVER () - 1)
)
SELECT * FROM picked JOIN stacked USING (unique_id)
"""

WIDE_FORECASTS_SQL = f"""
SELECT cutoff, unique_id, item_id, dept_id, cat_id, store_id, state_id,
    {", ".join(f"max(y_hat) FILTER (ds = cutoff + {k}) AS f{k + 1}" for k in range(28))}
FROM issued_forecasts LEFT JOIN series_attributes USING (unique_id) GROUP BY ALL
"""
