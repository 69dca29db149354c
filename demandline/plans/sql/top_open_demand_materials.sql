WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{sales_cells}},
forecast_long AS (
    SELECT s.werks AS location, s.matnr AS material, s.bdart AS demand_type, CAST(c.bucket AS INTEGER) AS bucket,
           CAST(date_trunc('month', c.last_day) AS DATE) AS month_start,
           CAST(GREATEST(COALESCE((SELECT q.quantity FROM sales_cells AS q
                          WHERE q.werks = s.werks AND q.matnr = s.matnr AND q.bedae = s.bdart AND q.bucket = c.bucket), 0), 0)
                AS DECIMAL(18,3)) AS quantity
    FROM seeds AS s CROSS JOIN calendar AS c
)

, totals AS (
    SELECT location, material, SUM(quantity) AS total FROM forecast_long GROUP BY location, material HAVING SUM(quantity) > 0
)
SELECT location, CAST(rnk AS INTEGER) AS rank, material, CAST(total AS DECIMAL(18,3)) AS total
FROM (
    SELECT t.*, (SELECT COUNT(*) FROM totals AS u
                 WHERE u.location IS NOT DISTINCT FROM t.location
                   AND (u.total > t.total OR (u.total = t.total AND t.material IS NULL AND u.material IS NOT NULL)
                        OR (u.total = t.total AND u.material < t.material))) + 1 AS rnk
    FROM totals AS t
) AS r
WHERE rnk <= 10
