"""DuckDB SQL equivalents of the forecasting queries that need no numerical optimization."""

from tiercast.queries.common_sql import ACTUALS_CTE, build_zero_filled_history_cte

_COMPLETE_MONTHS_CTE = f"""{ACTUALS_CTE},
starts AS (
    SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds,
        unnest(generate_series(date_trunc('month', first_ds), last_ds, INTERVAL 1 MONTH)) AS month
    FROM actuals GROUP BY unique_id
),
whole_months AS (
    SELECT unique_id, month, coalesce(sum(y), 0) AS y
    FROM starts
    LEFT JOIN (SELECT *, date_trunc('month', ds) AS month FROM actuals) USING (unique_id, month)
    WHERE month >= first_ds AND last_day(month) <= last_ds GROUP BY ALL
)"""

BASELINE_FORECASTS_SQL = f"""
WITH {build_zero_filled_history_cte(28)},
requests AS (
    SELECT *, if(n >= 7, requested, 'Naive') AS model
    FROM (SELECT *, unnest(['Naive', 'SeasonalNaive']) AS requested FROM ahead)
)
SELECT requested, r.unique_id, r.ds, if(model = 'Naive', last_y, h.y) AS y_hat,
    min(r.ds) OVER () AS cutoff, model
FROM requests r
LEFT JOIN history h ON h.unique_id = r.unique_id AND h.t = r.n - 6 + (step - 1) % 7
"""

NEXT_MONTH_SQL = f"""
WITH {_COMPLETE_MONTHS_CTE}
SELECT unique_id, last_day(max(month) + INTERVAL 1 MONTH) AS ds, max_by(y, month) AS y_hat,
    min(ds) OVER () AS cutoff
FROM whole_months GROUP BY unique_id
"""

NEXT_YEAR_SQL = f"""
WITH {_COMPLETE_MONTHS_CTE},
steps AS (
    SELECT unique_id, max(month) AS last_month, list(y ORDER BY month DESC) AS backwards,
        unnest(range(1, 13))::INT AS step
    FROM whole_months GROUP BY unique_id
)
SELECT unique_id, last_day(last_month + to_months(step)) AS ds,
    backwards[if(len(backwards) >= 12, 13 - step, 1)] AS y_hat, min(ds) OVER () AS cutoff,
    if(len(backwards) >= 12, 'SeasonalNaive', 'Naive') AS model
FROM steps
"""

NEXT_WEEK_HOURLY_SQL = """
WITH hours AS (
    SELECT store_id, date_trunc('hour', sold_at) AS hour, sum(units) AS y
    FROM (SELECT DISTINCT * FROM till_scans WHERE sold_at IS NOT NULL AND units IS NOT NULL)
    GROUP BY ALL
),
last_week AS (
    SELECT store_id, (SELECT max(hour) FROM hours) - to_hours(unnest(range(168))) AS hour
    FROM hours GROUP BY store_id
)
SELECT store_id, hour + INTERVAL 168 HOUR AS ds, coalesce(y, 0)::DOUBLE AS y_hat,
    min(ds) OVER () AS cutoff
FROM last_week LEFT JOIN hours USING (store_id, hour)
"""

CROSTON_FORECASTS_SQL = f"""
WITH {build_zero_filled_history_cte(28)},
sales AS (
    SELECT *, (t - lag(t, 1, 0) OVER (PARTITION BY unique_id ORDER BY t))::DOUBLE AS wait
    FROM history WHERE y > 0
),
smoothed AS (
    SELECT unique_id, count(*) AS sale_count,
        list_reduce(list(y ORDER BY t), lambda s, v: 0.9 * s + 0.1 * v) AS sale_size,
        list_reduce(list(wait ORDER BY t), lambda s, v: 0.9 * s + 0.1 * v) AS sale_wait
    FROM sales GROUP BY unique_id
)
SELECT unique_id, ds, coalesce(sale_size / sale_wait, 0) AS y_hat,
    coalesce(sale_count, 0) AS n_sales, sale_size, sale_wait
FROM ahead LEFT JOIN smoothed USING (unique_id)
"""

EXPONENTIAL_SMOOTHING_SQL = f"""
WITH {build_zero_filled_history_cte(0)},
levels AS (
    SELECT unique_id, min(y) < 0 AS fails,
        list_reduce(list(y ORDER BY t), lambda s, v: (s + v) / 2) AS level
    FROM history GROUP BY unique_id
)
SELECT unique_id, ds, if(fails, last_y, level) AS y_hat, if(fails, 'Naive', 'Custom') AS model
FROM ahead JOIN levels USING (unique_id)
"""


def _build_seasonal_naive_sql(lag: int, season_length: int, model: str) -> str:
    return f"""(
    WITH {build_zero_filled_history_cte(lag)}
    SELECT {lag} AS lag, a.unique_id, a.ds, if(a.n < {season_length}, last_y, h.y) AS y_hat,
        min(a.ds) OVER () AS cutoff, if(a.n < {season_length}, 'Naive', '{model}') AS model
    FROM ahead a LEFT JOIN history h ON h.unique_id = a.unique_id
        AND t = a.n - {season_length} + 1 + (step - 1) % {season_length}
)"""


PARTIALLY_RERUN_FOLDS_SQL = f"""
{_build_seasonal_naive_sql(28, 1, "Naive")} UNION ALL {_build_seasonal_naive_sql(35, 7, "SeasonalNaive")}
"""

PEER_FORECASTS_SQL = f"""
WITH {ACTUALS_CTE},
days AS (
    SELECT *, (SELECT max(ds) FROM actuals) + unnest(range(1, 29))::INT AS ds FROM series_attributes
    WHERE unique_id NOT IN (SELECT unique_id FROM actuals WHERE y IS NOT NULL)
),
evidence AS (
    SELECT *, unnest([1, 2, 3, 4]) AS remove FROM actuals JOIN series_attributes USING (unique_id)
    WHERE y IS NOT NULL AND ds > (SELECT max(ds) FROM actuals) - 28
),
nearest AS (
    SELECT d.unique_id, d.ds, remove, avg(y) AS mean, count(DISTINCT e.unique_id) AS n
    FROM days d JOIN evidence e ON dayofweek(d.ds) = dayofweek(e.ds)
    WHERE [
        d.item_id = e.item_id, d.dept_id = e.dept_id AND d.store_id = e.store_id,
        d.dept_id = e.dept_id, true
    ][remove]
    GROUP BY d.unique_id, d.ds, remove
    QUALIFY remove = min(remove) OVER (PARTITION BY d.unique_id, d.ds)
)
SELECT unique_id, ds, round(mean, 9) AS y_hat,
    ['item', 'dept_store', 'dept', 'total'][remove] AS basis, coalesce(n, 0) AS n_peers
FROM days LEFT JOIN nearest USING (unique_id, ds)
"""

PEER_GROUP_ACCURACY_SQL = f"""
WITH {ACTUALS_CTE},
aged AS (
    SELECT *, (SELECT max(ds) FROM actuals) - ds AS age, unnest([1, 2, 3, 4]) AS remove
    FROM actuals JOIN series_attributes USING (unique_id) WHERE y IS NOT NULL
),
errors AS (
    SELECT d.unique_id, d.ds, d.cat_id, d.remove, d.y - avg(e.y) AS error
    FROM (FROM aged WHERE age < 28) d
    LEFT JOIN (FROM aged WHERE age BETWEEN 28 AND 55) e
    ON d.remove = e.remove AND d.age % 7 = e.age % 7 AND d.unique_id <> e.unique_id
        AND [d.item_id, d.dept_id, d.dept_id, ''][d.remove]
            = [e.item_id, e.dept_id, e.dept_id, ''][e.remove]
        AND if(d.remove = 2, d.store_id, '') = if(e.remove = 2, e.store_id, '')
    GROUP BY d.unique_id, d.ds, d.cat_id, d.remove, d.y
)
SELECT cat_id, ['item', 'dept_store', 'dept', 'total'][remove] AS basis, count(*) AS n_values,
    count(error) AS n_forecast, avg(abs(error)) AS mae, avg(error) AS bias,
    count(*) FILTER (is_common) AS n_common, avg(abs(error)) FILTER (is_common) AS common_mae
FROM (SELECT *, count(error) OVER (PARTITION BY unique_id, ds) = 4 AS is_common FROM errors)
GROUP BY cat_id, remove
"""

STORE_UNITS_NOWCAST_SQL = """
WITH scans AS (
    SELECT DISTINCT *, sold_at::DATE AS ds, greatest(received_at::DATE - sold_at::DATE, 0) AS delay
    FROM till_scans WHERE sold_at IS NOT NULL AND units IS NOT NULL
),
cells AS (
    SELECT store_id, ds, delay, (SELECT max(ds) FROM scans) - ds AS age, count(*) n, sum(units) y
    FROM scans GROUP BY store_id, ds, delay
),
known AS (FROM cells WHERE delay <= age),
commonest AS (
    SELECT store_id, delay AS usual_delay FROM known GROUP BY store_id, delay
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sum(n) DESC, delay) = 1
),
evidence AS (
    SELECT * FROM known JOIN commonest USING (store_id) WINDOW w AS (PARTITION BY store_id, ds)
    QUALIFY 10 * sum(if(delay <= usual_delay, n, 0)) OVER w >= sum(n) OVER w
),
ladder AS (
    SELECT store_id, rung, sum(if(delay < rung, n, 0)) / sum(n) AS share
    FROM (SELECT DISTINCT store_id, delay AS rung FROM evidence) JOIN evidence USING (store_id)
    WHERE rung BETWEEN delay AND age GROUP BY store_id, rung
),
days AS (
    SELECT store_id, age, sum(n)::BIGINT AS n_rows, sum(y)::DOUBLE AS y FROM (
        SELECT store_id, age, n, y FROM known
        UNION ALL SELECT store_id, unnest(range(14)), 0, 0 FROM commonest
    ) GROUP BY store_id, age
),
rated AS (
    SELECT days.*, coalesce(product(share), 1) AS completeness
    FROM days LEFT JOIN ladder ON days.store_id = ladder.store_id AND rung > age GROUP BY ALL
),
compared AS (
    SELECT *, median(n_rows / nullif(completeness, 0)) OVER w AS usual_rows,
        median(y / nullif(completeness, 0)) OVER w AS usual_y
    FROM (SELECT * REPLACE (nullif(n_rows, 0) AS n_rows, if(n_rows > 0, y, NULL) AS y) FROM rated)
    WINDOW w AS (
        PARTITION BY store_id, age % 7 ORDER BY age RANGE BETWEEN 1 FOLLOWING AND 28 FOLLOWING
    )
)
SELECT store_id, (SELECT max(ds) FROM scans) - age::INT AS ds, n_rows, y, completeness,
    age < 14 AND 10 * (n_rows + 1) <= round(completeness * coalesce(usual_rows, 0), 6) AS is_outage,
    if(is_outage, usual_y, y / nullif(completeness, 0)) AS y_expected,
    coalesce(sold, 0)::DOUBLE AS y_final
FROM rated JOIN (SELECT store_id, age, usual_rows, usual_y FROM compared) USING (store_id, age)
LEFT JOIN (SELECT store_id, age, sum(y) AS sold FROM cells GROUP BY ALL) USING (store_id, age)
WHERE n_rows > 0 OR is_outage
"""
