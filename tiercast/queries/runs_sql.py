"""DuckDB SQL equivalents of the end-to-end pipeline runs with baseline models."""

from tiercast.queries.common_sql import (
    VALID_SCANS_CTE,
    ERROR_METRIC_EXPRS,
    RETAIL_NODES_CTE,
    explode_to_nodes,
)

SEASONAL_NAIVE_NODE_METRICS_SQL = f"""
WITH {RETAIL_NODES_CTE},
changes AS (
    SELECT unique_id, y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds) AS change
    FROM retail_nodes WHERE age >= 28
),
scales AS (SELECT unique_id, avg(abs(change)) AS scale FROM changes GROUP BY unique_id),
pairs AS (
    SELECT a.unique_id, a.y, f.y AS y_hat, a.y - f.y AS e
    FROM retail_nodes a JOIN retail_nodes f ON f.unique_id = a.unique_id AND f.age = 28 + a.age % 7
    WHERE a.age < 28
)
SELECT unique_id, {ERROR_METRIC_EXPRS} FROM pairs JOIN scales USING (unique_id) GROUP BY unique_id
"""

NAIVE_NODE_FORECASTS_SQL = f"""
WITH {RETAIL_NODES_CTE}
SELECT age AS lag, unique_id, n.ds + unnest(range(1, 29))::INT AS ds, y AS y_hat, n.ds + 1 AS cutoff
FROM retail_nodes n WHERE age IN (28, 35)
"""

ORDERED_RETAIL_PANEL_SQL = f"""
WITH {RETAIL_NODES_CTE},
sizes AS (
    SELECT node AS unique_id, count(*) AS size,
        row_number() OVER (ORDER BY size DESC, node DESC) - 1 AS node_index
    FROM {explode_to_nodes("wide_units")} GROUP BY node
)
SELECT unique_id, ds, round(y, 6) AS y, size, node_index,
    row_number() OVER (ORDER BY size DESC, unique_id DESC, ds DESC) - 1 AS row_index
FROM retail_nodes JOIN sizes USING (unique_id)
"""

CYCLE_ACCURACY_HISTORY_SQL = f"""
WITH {RETAIL_NODES_CTE}, {VALID_SCANS_CTE},
sold AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, ds, received_at::DATE AS known_on,
        units * sell_price AS y
    FROM counted_scans
    JOIN wide_units USING (item_id, store_id)
    JOIN retail_calendar ON date = ds
    JOIN prices USING (item_id, store_id, wm_yr_wk)
    WHERE ds > (SELECT max(ds) FROM retail_nodes)
),
entries AS (
    SELECT node, ds AS sold_on, known_on, sum(y) AS y FROM {explode_to_nodes("sold")} GROUP BY ALL
    UNION ALL SELECT unique_id, ds, ds, y FROM retail_nodes WHERE age < 7
),
turns AS (
    SELECT unique_id, ds AS t, ds + unnest([1, 29, 57]) AS cutoff FROM retail_nodes WHERE age = 0
),
days AS (SELECT *, unnest(range(28))::INT AS k FROM turns),
issued AS (
    SELECT cutoff, unique_id, t, cutoff + k AS ds, round(coalesce(sum(y), 0), 6) AS y_hat
    FROM days
    LEFT JOIN entries ON node = unique_id AND sold_on = cutoff - 7 + k % 7 AND known_on < cutoff
    GROUP BY ALL
)
SELECT cutoff, unique_id, ds, y_hat, if(ds < t + 57, round(coalesce(sum(y), 0), 6), NULL) AS y
FROM issued LEFT JOIN entries ON node = unique_id AND sold_on = ds
GROUP BY cutoff, unique_id, ds, y_hat, t
"""
