WITH {{params}}, {{calendar18}}, {{open_lines}}
SELECT o.rsnum, o.rspos, o.werks, o.matnr, o.bdart, o.bdter, CAST(c.bucket AS INTEGER) AS bucket,
       CAST(o.bdmng - o.enmng AS DECIMAL(18,3)) AS open_qty
FROM open_lines AS o
JOIN calendar AS c ON o.bdter <= c.last_day AND (c.first_day IS NULL OR o.bdter >= c.first_day)
