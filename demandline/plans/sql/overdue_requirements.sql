WITH {{params}}, {{open_lines}}
SELECT o.rsnum, o.rspos, o.werks, o.matnr, o.bdart, o.bdter,
       CAST(o.bdmng - o.enmng AS DECIMAL(18,3)) AS open_qty,
       CAST(p.as_of - o.bdter AS INTEGER) AS days_overdue
FROM open_lines AS o, params AS p
WHERE o.bdter < p.as_of AND o.bdmng - o.enmng > 0
