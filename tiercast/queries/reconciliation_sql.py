"""DuckDB SQL equivalents of the reconciliation queries that have a closed-form solution."""

from tiercast.queries.common_sql import (
    ACTUALS_CTE,
    ISSUED_FORECASTS_CTE,
    NODE_FORECASTS_CTE,
    explode_to_nodes,
)

_BASE_FORECASTS_CTE = f"""{ACTUALS_CTE},
members AS (SELECT unique_id, node, level FROM {explode_to_nodes("series_attributes")}),
node_days AS (
    SELECT node, ds, sum(y) AS y FROM members JOIN actuals USING (unique_id) GROUP BY ALL
),
targets AS (
    SELECT node, level, (SELECT max(ds) FROM actuals) + unnest([1, 2, 3, 4, 5, 6, 7]) AS target
    FROM members GROUP BY node, level
),
base AS (
    SELECT node, level, target AS ds, median(coalesce(y, 0)) AS base
    FROM (SELECT *, target - unnest([7, 14, 21, 28, 35]) AS ds FROM targets)
    LEFT JOIN node_days USING (node, ds) GROUP BY node, level, target
)"""

BOTTOM_UP_SQL = (
    f"WITH {ISSUED_FORECASTS_CTE}, {NODE_FORECASTS_CTE} SELECT * FROM node_forecasts"
)

COHERENCE_GAPS_SQL = f"""
WITH {_BASE_FORECASTS_CTE},
bottom AS (SELECT unique_id, ds, base FROM base JOIN members USING (node, level) WHERE level = 5),
sums AS (
    SELECT node, ds, sum(base) AS bottom_sum FROM bottom JOIN members USING (unique_id) GROUP BY ALL
)
SELECT node AS unique_id, ds, level, base, bottom_sum, round(base - bottom_sum, 4) AS gap
FROM base JOIN sums USING (node, ds)
"""

TOP_DOWN_SQL = f"""
WITH {_BASE_FORECASTS_CTE},
revenue AS (
    SELECT node, sum(y) AS revenue FROM node_days
    WHERE ds > (SELECT max(ds) FROM actuals) - 28 GROUP BY node
),
nodes AS (SELECT * FROM base LEFT JOIN revenue USING (node))
SELECT n.node AS unique_id, ds, n.level, coalesce(n.revenue, 0) / nullif(total.revenue, 0) AS share,
    share * total.base AS y_hat
FROM nodes n JOIN (SELECT * FROM nodes WHERE level = 11) total USING (ds)
"""
