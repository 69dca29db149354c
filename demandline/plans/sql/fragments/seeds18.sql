seeds AS (
    SELECT DISTINCT o.werks, o.matnr, o.bdart
    FROM open_lines AS o, params AS p
    WHERE o.matnr IS NOT NULL AND o.matnr <> '' AND o.bdmng <> 0
      AND o.bdter BETWEEN CAST(p.as_of - INTERVAL 1 YEAR AS DATE) AND CAST(p.as_of + INTERVAL 18 MONTH AS DATE)
)
