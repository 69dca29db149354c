WITH {{params}},
{{supply}},
{{order_backlog}},
demand AS (
    SELECT werks, matnr, due, open_qty FROM order_backlog
    UNION ALL
    SELECT werks, matnr, bdter, open_qty FROM parts_needed WHERE werks IS NOT NULL AND matnr <> '' AND bdter IS NOT NULL
),
needs AS (
    SELECT werks, matnr, due, SUM(SUM(open_qty)) OVER (PARTITION BY werks, matnr ORDER BY due) AS need FROM demand GROUP BY werks, matnr, due
),
line_dates AS (
    SELECT b.vbeln, b.posnr, b.etenr, b.mbdat, MIN(s.z_date) AS supply_date
    FROM order_backlog AS b
    LEFT JOIN needs AS n ON n.werks = b.werks AND n.matnr = b.matnr AND n.due = b.due
    LEFT JOIN supply AS s ON s.werks = n.werks AND s.matnr = n.matnr AND s.total >= n.need
    GROUP BY b.vbeln, b.posnr, b.etenr, b.mbdat
)
SELECT d.vbeln, h.kunnr, COUNT(*) AS lines, MAX(d.mbdat) AS due_date,
       COUNT(*) FILTER (WHERE d.supply_date IS NULL OR d.supply_date > d.mbdat) AS late_lines,
       CASE WHEN COUNT(*) = COUNT(d.supply_date) THEN MAX(d.supply_date) END AS complete_date
FROM line_dates AS d JOIN vbak AS h ON h.vbeln = d.vbeln
GROUP BY d.vbeln, h.kunnr
