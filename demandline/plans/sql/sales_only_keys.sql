WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{sales_cells}},
lines AS (
    SELECT i.werks, i.matnr, i.bedae, COUNT(*) AS open_lines
    FROM vbep AS e
    JOIN vbap AS i ON e.vbeln = i.vbeln AND e.posnr = i.posnr
    JOIN vbup AS s ON s.vbeln = e.vbeln AND s.posnr = e.posnr AND s.gbsta IN ('A', 'B')
    JOIN vbak AS h ON h.vbeln = e.vbeln
    JOIN calendar AS c ON e.mbdat <= c.last_day AND (c.first_day IS NULL OR e.mbdat >= c.first_day)
    GROUP BY i.werks, i.matnr, i.bedae
)
SELECT l.werks AS location, l.matnr AS material, l.bedae AS demand_type, l.open_lines,
       CAST((SELECT SUM(q.quantity) FROM sales_cells AS q
             WHERE q.werks IS NOT DISTINCT FROM l.werks AND q.matnr IS NOT DISTINCT FROM l.matnr
               AND q.bedae IS NOT DISTINCT FROM l.bedae) AS DECIMAL(18,3)) AS open_quantity
FROM lines AS l
WHERE NOT EXISTS (SELECT 1 FROM seeds AS s WHERE s.werks IS NOT DISTINCT FROM l.werks
                  AND s.matnr IS NOT DISTINCT FROM l.matnr AND s.bdart IS NOT DISTINCT FROM l.bedae)
