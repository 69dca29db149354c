production_cells AS (
    SELECT o.werks, o.matnr, o.bdart, c.bucket, SUM(o.bdmng - o.enmng) AS quantity
    FROM open_lines AS o
    JOIN calendar AS c ON o.bdter <= c.last_day AND (c.first_day IS NULL OR o.bdter >= c.first_day)
    GROUP BY o.werks, o.matnr, o.bdart, c.bucket
)
