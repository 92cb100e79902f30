"""DuckDB SQL equivalents of the hierarchy queries."""

from tiercast.queries.common_sql import (
    ACTUALS_CTE,
    UNPIVOTED_SALES_CTE,
    NODE_ID_PARTS,
    NODE_SIZES_CTE,
    PRICED_SALES_CTE,
    PRICES_CTE,
    WHOLESALE_NODES_CTE,
    LATEST_CORRECTIONS_CTE,
    explode_to_nodes,
)

# Must be used in a WITH RECURSIVE clause.
_SPEC_LEVELS_CTE = """crossed(spec_name, dimensions, level_columns) AS (
    SELECT spec_name, dimensions, []::VARCHAR[] FROM hierarchy_specs
    UNION ALL
    SELECT spec_name, dimensions, level_columns || [unnest(dimensions[len(level_columns) + 1])]
    FROM crossed
),
listed AS (
    SELECT * FROM crossed WHERE len(level_columns) IN (0, len(dimensions))
    UNION SELECT spec_name, dimensions, [unnest(flatten(dimensions))] FROM hierarchy_specs
),
spec_levels AS (
    SELECT spec_name, level_columns, row_number() OVER (
        PARTITION BY spec_name
        ORDER BY len(level_columns) DESC,
            [list_position(flatten(dimensions), c) FOR c IN level_columns]
    )::INT - 1 AS level
    FROM listed
)"""

_UNNEST_SPEC_LEVELS = (
    "unnest((SELECT list(spec_levels) FROM spec_levels), max_depth := 2)"
)

_MEMBERS = explode_to_nodes(
    "(SELECT *, row_number() OVER (ORDER BY unique_id) - 1 AS bottom_index FROM series_attributes)"
)

NODE_PANEL_SQL = f"WITH {ACTUALS_CTE}, {WHOLESALE_NODES_CTE} SELECT unique_id, ds, y FROM wholesale_nodes"

LEVEL_SIZES_SQL = f"""
WITH RECURSIVE {_SPEC_LEVELS_CTE},
nodes AS (
    SELECT spec_name, level, level_columns, {NODE_ID_PARTS}, count(*) AS size
    FROM (SELECT *, {_UNNEST_SPEC_LEVELS} FROM series_attributes) GROUP BY ALL
)
SELECT spec_name, level, level_columns, count(*) AS n_nodes, max(size) AS max_size
FROM nodes GROUP BY ALL
"""

NODE_CATALOG_SQL = f"""
WITH {NODE_SIZES_CTE}
SELECT unique_id, level, pieces[1] AS item_id, pieces[2] AS dept_id, pieces[3] AS cat_id,
    pieces[4] AS store_id, pieces[5] AS state_id, size, node_index
FROM node_sizes
"""

MEMBER_PAGES_SQL = f"""
SELECT node AS unique_id, level, bottom_index // 65536 AS page,
    list_sort(list(bottom_index)) AS members
FROM {_MEMBERS} GROUP BY node, level, page
"""

SUMMING_MATRIX_SQL = f"""
WITH {NODE_SIZES_CTE}
SELECT node_index, bottom_index, n.unique_id, m.unique_id AS bottom_id, 1::DOUBLE AS weight
FROM {_MEMBERS} m JOIN node_sizes n ON n.unique_id = m.node
"""

DENSE_SUMMING_MATRIX_SQL = f"""
WITH {NODE_SIZES_CTE}
SELECT n.unique_id, m.unique_id AS bottom_id, (n.unique_id = m.node)::DOUBLE AS weight
FROM {_MEMBERS} m JOIN node_sizes n USING (level)
WHERE NOT list_has_any(level_columns, ['item_id', 'store_id'])
"""

SORTED_NODE_PANEL_SQL = f"""
WITH {ACTUALS_CTE}, {WHOLESALE_NODES_CTE}, {NODE_SIZES_CTE}
SELECT unique_id, ds, y, coalesce(n.size, 0) AS size,
    row_number() OVER (ORDER BY n.size DESC NULLS LAST, unique_id DESC, ds DESC) - 1 AS row_index
FROM wholesale_nodes LEFT JOIN node_sizes n USING (unique_id)
"""

DEPT_STORE_REVENUE_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT coalesce(dept_id, '<null>') AS dept_id, store_id, date AS ds,
    coalesce(sum(dollar_sales), 0) AS y
FROM priced_cells GROUP BY ALL
"""

WEEKLY_NODE_UNITS_SQL = f"""
WITH {UNPIVOTED_SALES_CTE}
SELECT node AS unique_id, wm_yr_wk, level, min(date) AS ds, count(DISTINCT d)::INT AS n_days,
    coalesce(sum(unit_sales), 0)::BIGINT AS units
FROM {explode_to_nodes("wide_units")}
JOIN (SELECT id, d, unit_sales FROM cells) USING (id)
JOIN retail_calendar USING (d)
GROUP BY node, wm_yr_wk, level
"""

MONTHLY_SPEC_PANELS_SQL = f"""
WITH RECURSIVE {_SPEC_LEVELS_CTE}, {ACTUALS_CTE},
months AS (SELECT unique_id, last_day(ds) AS ds, sum(y) AS y FROM actuals GROUP BY ALL)
SELECT spec_name, list_aggregate({NODE_ID_PARTS}, 'string_agg', '_') AS unique_id, ds,
    coalesce(sum(y), 0) AS y
FROM (SELECT *, {_UNNEST_SPEC_LEVELS} FROM months LEFT JOIN series_attributes USING (unique_id))
GROUP BY ALL
"""

REFRESHED_NODE_DAYS_SQL = f"""
WITH {UNPIVOTED_SALES_CTE}, {PRICES_CTE}, {LATEST_CORRECTIONS_CTE},
revenue AS (
    SELECT id, date AS ds, correction_id,
        if(i IS NULL, NULL, coalesce(cells.unit_sales * sell_price, 0)) AS old,
        if(correction_id IS NULL, old, coalesce(winners.unit_sales * sell_price, 0)) AS new
    FROM (SELECT id, d, i, unit_sales FROM cells) cells
    FULL JOIN winners USING (id, d)
    JOIN (SELECT id, item_id, store_id FROM wide_units) USING (id)
    JOIN retail_calendar USING (d)
    LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
)
SELECT node AS unique_id, ds, count(correction_id) AS n_cells, round(sum(old), 6) AS y_before,
    round(sum(new), 6) AS y_after
FROM {explode_to_nodes("wide_units")} JOIN revenue USING (id)
GROUP BY node, ds HAVING n_cells > 0
"""
