"""DuckDB reference SQL for the backtesting queries."""

from tiercast.queries.common_sql import ACTUALS_CTE, RETAIL_NODES_CTE

_FREQS = "['D', 'W', 'W-FRI', 'MS', 'QS', 'YS', 'M', 'Q', 'Y']"

_MATCHES_FREQ = """CASE freq
    WHEN 'D' THEN true
    WHEN 'W' THEN dayname(day) = 'Sunday'
    WHEN 'W-FRI' THEN dayname(day) = 'Friday'
    WHEN 'MS' THEN day = date_trunc('month', day)
    WHEN 'QS' THEN day = date_trunc('quarter', day)
    WHEN 'YS' THEN day = date_trunc('year', day)
    WHEN 'M' THEN day + 1 = date_trunc('month', day + 1)
    WHEN 'Q' THEN day + 1 = date_trunc('quarter', day + 1)
    WHEN 'Y' THEN day + 1 = date_trunc('year', day + 1)
END"""

TRAINING_FOLDS_SQL = f"""
WITH {ACTUALS_CTE}
SELECT lag, unique_id, ds, y, last_ds - lag AS train_end
FROM (SELECT *, max(ds) OVER () AS last_ds, unnest([28, 35]) AS lag FROM actuals)
WHERE ds <= train_end
"""

FOLD_SIZES_SQL = f"""
WITH {ACTUALS_CTE},
days AS (
    SELECT min(ds) AS first_ds, max(ds) AS last_ds,
        unnest(generate_series(first_ds, last_ds, INTERVAL 1 DAY))::DATE AS day
    FROM actuals
),
grids AS (
    SELECT freq, last_ds, unnest([0, 1, 3, 28, 35]) AS lag,
        list(day ORDER BY day DESC) FILTER (if(freq = '3D', (day - first_ds) % 3 = 0, {_MATCHES_FREQ}))
            AS backwards
    FROM (SELECT *, unnest({_FREQS} || ['3D']) AS freq FROM days) GROUP BY freq, last_ds
),
folds AS (SELECT freq, lag, if(lag = 0, last_ds, backwards[lag + 1]) AS train_end FROM grids)
SELECT folds.*, count(ds) AS train_rows, count(DISTINCT unique_id) AS train_series
FROM folds LEFT JOIN actuals ON ds <= train_end GROUP BY ALL
"""

FUTURE_DATES_SQL = f"""
WITH days AS (
    SELECT unique_id, max(ds) + unnest(range(1, 1100))::INT AS day
    FROM daily_series GROUP BY unique_id
)
SELECT unique_id, freq, row_number() OVER (PARTITION BY unique_id, freq ORDER BY day)::INT AS step,
    day AS ds
FROM (SELECT *, unnest({_FREQS}) AS freq FROM days)
WHERE {_MATCHES_FREQ} QUALIFY step <= 3
"""

REPLACED_FOLDS_SQL = """
WITH rerun AS (SELECT * EXCLUDE (model) FROM candidate_forecasts WHERE model = 'depot_tool')
SELECT ((SELECT max(ds) FROM daily_series) + 1 - cutoff)::INT AS lag, *
FROM (SELECT * FROM rerun UNION SELECT * FROM issued_forecasts ANTI JOIN rerun USING (cutoff))
"""

ROLLING_ORIGIN_ACCURACY_SQL = f"""
WITH {RETAIL_NODES_CTE},
steps AS (
    SELECT lag, unnest(range(28))::INT AS k FROM (SELECT unnest(range(28, 365, 7))::INT AS lag)
    WHERE lag + 6 <= (SELECT max(age) FROM retail_nodes)
),
pairs AS (
    SELECT lag, a.level, a.unique_id, a.ds - k - 1 AS train_end, a.y, a.y - f.y AS e
    FROM steps
    JOIN retail_nodes a ON a.age = lag - k - 1
    JOIN retail_nodes f ON f.unique_id = a.unique_id AND f.age = lag + 6 - k % 7
)
SELECT lag, level, train_end, count(DISTINCT unique_id) AS n_nodes, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse, sum(abs(e)) / nullif(sum(abs(y)), 0) AS wape
FROM pairs GROUP BY ALL
"""

ORDER_REVENUE_ACCURACY_SQL = """
WITH lines AS (
    SELECT coalesce(p_type, '<null>') AS p, coalesce(n_name, '<null>') AS n,
        coalesce(r_name, '<null>') AS r, l_extendedprice,
        datediff('month', l_shipdate, max(l_shipdate) OVER ()) AS age
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE l_shipdate IS NOT NULL
),
sums AS (
    SELECT concat_ws('_', coalesce(p, '<...>'), coalesce(n, '<...>'), coalesce(r, '<...>'))
        AS unique_id, age, sum(l_extendedprice) AS revenue
    FROM lines GROUP BY age, GROUPING SETS ((p, r), (p, n), p, r, n, ())
),
months AS (
    SELECT unique_id, age, coalesce(revenue, 0) AS y,
        y - lag(y, 12) OVER by_time AS e, y - lag(y) OVER by_time AS change
    FROM (
        SELECT unique_id, unnest(range(1, (SELECT max(age) FROM lines) + 1)) AS age
        FROM sums GROUP BY unique_id
    ) LEFT JOIN sums USING (unique_id, age)
    WINDOW by_time AS (PARTITION BY unique_id ORDER BY age DESC)
)
SELECT unique_id, avg(abs(e)) FILTER (age <= 12) AS mae,
    sum(abs(e)) FILTER (age <= 12) / nullif(sum(abs(y)) FILTER (age <= 12), 0) AS wape,
    mae / nullif(avg(abs(change)) FILTER (age > 12), 0) AS mase
FROM months GROUP BY unique_id HAVING count(*) >= 24
"""
