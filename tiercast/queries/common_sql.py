"""Shared CTEs and expressions for the DuckDB reference SQL."""

# Deduplicated wholesale actuals, with one row per series and day.
ACTUALS_CTE = "actuals AS (SELECT DISTINCT * FROM daily_series)"

ISSUED_FORECASTS_CTE = "issued AS (SELECT DISTINCT * FROM issued_forecasts)"

FORECAST_ACTUAL_PAIRS_CTE = f"""{ACTUALS_CTE}, {ISSUED_FORECASTS_CTE},
pairs AS (
    SELECT *, y - y_hat AS e FROM issued JOIN actuals USING (unique_id, ds) WHERE e IS NOT NULL
)"""

PRICES_CTE = "prices AS (SELECT DISTINCT * FROM sell_prices)"

UNPIVOTED_SALES_CTE = """cells AS (
    SELECT *, regexp_replace(id, '_evaluation', '') AS unique_id, d[3:]::BIGINT AS i
    FROM wide_units UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_[0-9]+$')))
)"""

PRICED_SALES_CTE = f"""{UNPIVOTED_SALES_CTE}, {PRICES_CTE},
priced_cells AS (
    SELECT cells.*, date, wm_yr_wk, sell_price, unit_sales * sell_price AS dollar_sales
    FROM cells
    LEFT JOIN retail_calendar USING (d)
    LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
)"""

VALID_SCANS_CTE = """counted_scans AS (
    SELECT DISTINCT *, sold_at::DATE AS ds FROM till_scans
    WHERE item_id IS NOT NULL AND sold_at IS NOT NULL AND units IS NOT NULL
)"""

LATEST_CORRECTIONS_CTE = """winners AS (
    SELECT id, d, unit_sales, correction_id, received_at FROM unit_corrections
    WHERE id IN (SELECT id FROM wide_units) AND d IN (SELECT d FROM retail_calendar)
    QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY received_at DESC, correction_id DESC) = 1
)"""

_LEVEL_COLUMNS = """[
    ['cat_id', 'state_id'], ['cat_id', 'store_id'], ['dept_id', 'state_id'],
    ['dept_id', 'store_id'], ['item_id', 'state_id'], ['item_id', 'store_id'],
    ['cat_id'], ['dept_id'], ['item_id'], ['state_id'], ['store_id'], []
]"""

# Components of a row's node ID at the hierarchy level defined by level_columns.
NODE_ID_PARTS = """[
    if('item_id' IN level_columns, coalesce(item_id, '<null>'), '<...>'),
    if('dept_id' IN level_columns, coalesce(dept_id, '<null>'), '<...>'),
    if('cat_id' IN level_columns, coalesce(cat_id, '<null>'), '<...>'),
    if('store_id' IN level_columns, coalesce(store_id, '<null>'), '<...>'),
    if('state_id' IN level_columns, coalesce(state_id, '<null>'), '<...>')
]"""


def explode_to_nodes(relation: str) -> str:
    """Build a subquery that repeats each row of ``relation`` per ``level``, adding its ``node``."""
    return f"""(
        SELECT *, {_LEVEL_COLUMNS}[level + 1] AS level_columns, {NODE_ID_PARTS} AS pieces,
            list_aggregate(pieces, 'string_agg', '_') AS node
        FROM (SELECT *, unnest(range(12))::INT AS level FROM {relation})
    )"""


def build_zero_filled_history_cte(lag: int) -> str:
    """Build the CTEs for each series' training history and forecast horizon.

    ``history`` contains zero-filled daily values, indexed ``t = 1..n``, up to ``lag`` days before
    the last date in the data. ``ahead`` contains the 28 days following each series' history.
    """
    return f"""{ACTUALS_CTE},
spans AS (
    SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds, (last_ds - first_ds + 1)::INT AS n
    FROM actuals WHERE ds <= (SELECT max(ds) FROM actuals) - {lag} GROUP BY unique_id
),
history AS (
    SELECT unique_id, ds, t, n, coalesce(y, 0) AS y
    FROM (SELECT *, first_ds + t - 1 AS ds FROM (SELECT *, unnest(range(n))::INT + 1 t FROM spans))
    LEFT JOIN actuals USING (unique_id, ds)
),
ahead AS (
    SELECT unique_id, n, step, ds + step AS ds, y AS last_y
    FROM (SELECT *, unnest(range(28))::INT + 1 AS step FROM history WHERE t = n)
)"""


NODE_SIZES_CTE = f"""node_sizes AS (
    SELECT node AS unique_id, level, pieces, count(*) AS size,
        row_number() OVER (ORDER BY size DESC, node DESC) - 1 AS node_index
    FROM {explode_to_nodes("series_attributes")} GROUP BY node, level, pieces
)"""

# Requires ACTUALS_CTE.
WHOLESALE_NODES_CTE = f"""wholesale_nodes AS (
    SELECT node AS unique_id, level, ds, coalesce(sum(y), 0) AS y
    FROM {explode_to_nodes("actuals LEFT JOIN series_attributes USING (unique_id)")}
    GROUP BY node, level, ds
)"""

RETAIL_NODES_CTE = f"""{PRICED_SALES_CTE},
retail_nodes AS (
    SELECT node AS unique_id, level, date AS ds, coalesce(sum(dollar_sales), 0) AS y,
        (max(date) OVER () - date)::INT AS age
    FROM {explode_to_nodes("wide_units")}
    JOIN (SELECT id, date, dollar_sales FROM priced_cells) USING (id)
    GROUP BY node, level, date
)"""

# Requires ISSUED_FORECASTS_CTE.
NODE_FORECASTS_CTE = f"""node_forecasts AS (
    SELECT node AS unique_id, cutoff, ds, level, sum(y_hat) AS y_hat, count(*) AS n_series
    FROM {explode_to_nodes("issued LEFT JOIN series_attributes USING (unique_id)")}
    WHERE y_hat IS NOT NULL GROUP BY node, cutoff, ds, level
)"""

# Aggregate expressions over the columns y, y_hat, e (y - y_hat) and the per-series scale.
ERROR_METRIC_EXPRS = """
    avg(e * e) AS mse, avg(abs(e)) AS mae, sqrt(mse) AS rmse,
    sum(abs(e) / abs(y)) / count(*) AS mape,
    sum(abs(e) / (abs(y) + abs(y_hat))) / count(*) AS smape,
    sum(abs(e)) / sum(abs(y)) AS wape, mae / max(scale) AS mase, rmse / max(scale) AS rmsse"""
