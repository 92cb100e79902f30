"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from tiercast.queries.common_sql import (
    VALID_SCANS_CTE,
    FORECAST_ACTUAL_PAIRS_CTE,
    PRICED_SALES_CTE,
    PRICES_CTE,
    LATEST_CORRECTIONS_CTE,
    explode_to_nodes,
    build_zero_filled_history_cte,
)

PRICED_SALES_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT unique_id, i, date, unit_sales, sell_price, dollar_sales FROM priced_cells
"""

DAILY_UNITS_SQL = f"""
WITH {VALID_SCANS_CTE}
SELECT item_id, store_id, ds, sum(units)::BIGINT AS unit_sales, count(*) AS n_scans
FROM counted_scans GROUP BY ALL
"""

SCANNED_NODE_REVENUE_SQL = f"""
WITH {VALID_SCANS_CTE}, {PRICES_CTE},
sold AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, ds,
        coalesce(units * sell_price, 0) AS revenue
    FROM counted_scans
    LEFT JOIN wide_units USING (item_id, store_id)
    LEFT JOIN retail_calendar ON date = ds
    LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
)
SELECT node AS unique_id, ds, level, round(sum(revenue), 6) AS y
FROM {explode_to_nodes("sold")} GROUP BY ALL
"""

LATEST_CORRECTIONS_SQL = f"WITH {LATEST_CORRECTIONS_CTE} SELECT * FROM winners"

CURRENT_FORECASTS_SQL = f"""
WITH {build_zero_filled_history_cte(0)}
SELECT a.unique_id, a.ds, if(a.n >= 7, h.y, last_y) AS y_hat,
    if(a.n >= 7, 'SeasonalNaive', 'Naive') AS model
FROM ahead a LEFT JOIN history h ON h.unique_id = a.unique_id AND h.t = a.n - 6 + (step - 1) % 7
"""

RUNNING_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_PAIRS_CTE}
SELECT unique_id, cutoff, count(*) AS n_pairs, max(ds) AS last_ds, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse, sum(abs(e)) / nullif(sum(abs(y)), 0) AS wape
FROM pairs GROUP BY ALL
"""
