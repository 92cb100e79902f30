"""DuckDB SQL equivalents of the preparation queries."""

from tiercast.queries.common_sql import (
    ACTUALS_CTE,
    UNPIVOTED_SALES_CTE,
    VALID_SCANS_CTE,
    PRICED_SALES_CTE,
    PRICES_CTE,
    LATEST_CORRECTIONS_CTE,
)

CAPPED_LONG_TABLE_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT unique_id, i, date, unit_sales, sell_price, dollar_sales FROM priced_cells
QUALIFY dense_rank() OVER (ORDER BY unique_id) <= 1000
"""

SERIES_DIMENSION_SQL = """
SELECT regexp_replace(id, '_evaluation', '') AS unique_id, item_id, dept_id, cat_id, store_id,
    state_id, row_number() OVER (ORDER BY unique_id) - 1 AS bottom_index
FROM wide_units
"""

RAW_INPUT_AUDIT_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT id,
    (5 - list_count([item_id, dept_id, cat_id, store_id, state_id]))::INT AS null_attributes,
    count(*) FILTER (unit_sales IS NULL) AS null_cells,
    count(*) FILTER (unit_sales < 0) AS negative_cells,
    min(date) FILTER (unit_sales > 0) AS first_sale,
    max(date) FILTER (unit_sales > 0) AS last_sale,
    count(*) FILTER (unit_sales != 0 AND sell_price IS NULL) AS unpriced_days,
    coalesce(sum(unit_sales) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM priced_cells GROUP BY ALL
"""

PANEL_AUDIT_SQL = """
SELECT unique_id, unique_id IN (SELECT unique_id FROM series_attributes) AS listed,
    min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS n_days,
    count(ds) - n_days AS repeated_rows,
    coalesce(last_ds - first_ds + 1 - n_days, 0) AS missing_days,
    count(DISTINCT ds) FILTER (y IS NULL) AS null_days,
    count(DISTINCT ds) FILTER (y = 0) AS zero_days,
    count(DISTINCT ds) FILTER (y < 0) AS negative_days,
    ((SELECT max(ds) FROM daily_series) - last_ds)::INT AS stale_days
FROM (SELECT * FROM daily_series FULL JOIN series_attributes USING (unique_id)) GROUP BY unique_id
"""

NESTING_VIOLATIONS_SQL = """
WITH links(attribute, child, parent) AS (
    SELECT 'item_id', item_id, dept_id FROM wide_units
    UNION ALL SELECT 'dept_id', dept_id, cat_id FROM wide_units
    UNION ALL SELECT 'store_id', store_id, state_id FROM wide_units
)
SELECT attribute, child, list_sort(list_distinct(list(parent))) AS parents,
    count(*) AS n_series, count(*) - count(parent) AS null_parents
FROM links WHERE child IS NOT NULL
GROUP BY attribute, child HAVING len(parents) > 1 OR null_parents > 0
"""

FILLED_PANEL_SQL = f"""
WITH {ACTUALS_CTE},
days AS (
    SELECT unique_id,
        unnest(generate_series(min(ds), (SELECT max(ds) FROM actuals), INTERVAL 1 DAY))::DATE AS ds
    FROM actuals GROUP BY unique_id
)
SELECT unique_id, ds, coalesce(a.y, 0) AS y, a.y IS NULL AS filled
FROM days LEFT JOIN actuals a USING (unique_id, ds)
"""

RESAMPLED_PANEL_SQL = f"""
WITH {ACTUALS_CTE},
days AS (
    SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds,
        unnest(generate_series(first_ds, last_ds, INTERVAL 1 DAY))::DATE AS ds
    FROM actuals GROUP BY unique_id
),
periods AS (
    SELECT *, date_trunc(unit, ds)::DATE AS period_start,
        (period_start + ('1 ' || unit)::INTERVAL)::DATE - 1 AS period_end
    FROM (
        SELECT *, unnest(['week', 'month', 'quarter']) AS unit
        FROM days LEFT JOIN actuals USING (unique_id, ds)
    )
)
SELECT upper(unit[1]) AS freq, unique_id, period_end AS ds, coalesce(sum(y), 0) AS y,
    count(y)::INT AS n_days, period_start >= first_ds AND period_end <= last_ds AS complete
FROM periods GROUP BY ALL
"""

SCANNED_PANEL_SQL = f"""
WITH {VALID_SCANS_CTE}, {PRICES_CTE},
days AS (
    SELECT item_id, store_id, unnest((
        SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM counted_scans
    ))::DATE AS ds
    FROM counted_scans GROUP BY item_id, store_id
)
SELECT item_id, store_id, ds, coalesce(sum(units), 0)::BIGINT AS unit_sales, sell_price,
    unit_sales * sell_price AS dollar_sales
FROM days
LEFT JOIN counted_scans USING (item_id, store_id, ds)
LEFT JOIN retail_calendar ON date = ds
LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
GROUP BY item_id, store_id, ds, sell_price
"""

_PARSED_LINES_CTE = """split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields
    FROM price_uploads
),
judged AS (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(raw) != 4 OR array_to_string(raw, ',') != line THEN 'malformed'
        WHEN fields = ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'] THEN 'header'
        WHEN fields[1] = '' OR fields[2] = '' THEN 'bad_key'
        WHEN NOT regexp_full_match(fields[3], '[0-9]{1,18}') THEN 'bad_key'
        WHEN NOT regexp_full_match(fields[4], '([0-9]+([.][0-9]+)?)?') THEN 'bad_price'
        ELSE 'ok' END AS status, if(status = 'ok', fields, NULL) AS kept
    FROM split
),
parsed AS (
    SELECT line_id, status, kept[1] AS store_id, kept[2] AS item_id, kept[3]::BIGINT AS wm_yr_wk,
        nullif(kept[4], '')::DOUBLE AS sell_price
    FROM judged
)"""

PARSED_PRICE_LINES_SQL = f"WITH {_PARSED_LINES_CTE} SELECT * FROM parsed"

MERGED_PRICES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT store_id, item_id, wm_yr_wk, sell_price, line_id
FROM (SELECT * FROM sell_prices UNION ALL BY NAME SELECT * FROM parsed WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, wm_yr_wk ORDER BY line_id DESC NULLS LAST
) = 1
"""

CORRECTED_UNITS_SQL = f"""
WITH {UNPIVOTED_SALES_CTE}, {LATEST_CORRECTIONS_CTE}
SELECT regexp_replace(id, '_evaluation', '') AS unique_id, d[3:]::BIGINT AS i,
    if(correction_id IS NULL, cells.unit_sales, winners.unit_sales) AS unit_sales, correction_id
FROM cells FULL JOIN winners USING (id, d)
"""

CLEANED_PANEL_SQL = f"""
WITH {ACTUALS_CTE},
past AS (
    SELECT unique_id, ds + 7 * unnest(range(1, 13))::INT AS ds, y AS value
    FROM actuals WHERE y IS NOT NULL
),
usuals AS (
    SELECT unique_id, ds, median(value) AS centre FROM past GROUP BY ALL HAVING count(*) >= 6
),
ranges AS (
    SELECT unique_id, ds, centre, median(abs(value - centre)) AS width
    FROM past JOIN usuals USING (unique_id, ds) GROUP BY ALL
)
SELECT unique_id, ds, y, round(centre, 6) AS usual, round(width, 6) AS spread,
    round(CASE
        WHEN width >= 0.000001 AND y < centre - 6 * width THEN centre - 6 * width
        WHEN width >= 0.000001 AND y > centre + 6 * width THEN centre + 6 * width
        ELSE y END, 6) AS y_clean
FROM actuals LEFT JOIN ranges USING (unique_id, ds)
"""

SERIES_SEGMENTS_SQL = f"""
WITH {PRICED_SALES_CTE},
sold AS (
    SELECT unique_id, count(*) AS n, min(i) AS first_i, max(i) AS last_i,
        var_pop(unit_sales) / avg(unit_sales) ** 2 AS cv2
    FROM cells WHERE unit_sales > 0 GROUP BY unique_id
),
series AS (
    SELECT unique_id, coalesce(n, 0) AS n_sales, cv2,
        count(unit_sales) FILTER (i BETWEEN first_i AND last_i) / n AS adi,
        round(coalesce(sum(dollar_sales), 0), 4) AS revenue
    FROM priced_cells LEFT JOIN sold USING (unique_id) GROUP BY unique_id, n, cv2
)
SELECT unique_id, n_sales, adi, cv2,
    CASE
        WHEN n_sales = 0 THEN 'none'
        WHEN round(adi, 9) < 1.32 THEN if(round(cv2, 9) < 0.49, 'smooth', 'erratic')
        ELSE if(round(cv2, 9) < 0.49, 'intermittent', 'lumpy') END AS pattern,
    revenue,
    if(revenue > 0, coalesce(sum(revenue) OVER higher, 0) / sum(greatest(revenue, 0)) OVER (), NULL)
        AS share_above,
    CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS tier
FROM series
WINDOW higher AS (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""
