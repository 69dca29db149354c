WITH {{params}},
{{supply}},
asked AS (
    SELECT *, SUM(open_qty) OVER (PARTITION BY werks, matnr ORDER BY bdter, rsnum, rspos) AS need
    FROM parts_needed
    WHERE werks IS NOT NULL AND matnr <> '' AND bdter IS NOT NULL
),
served AS (
    SELECT a.rsnum, a.rspos, a.werks, a.matnr, a.bdter, a.open_qty, MIN(s.z_date) AS supply_date
    FROM asked AS a LEFT JOIN supply AS s ON s.werks = a.werks AND s.matnr = a.matnr AND s.total >= a.need
    GROUP BY a.rsnum, a.rspos, a.werks, a.matnr, a.bdter, a.open_qty
)
SELECT rsnum, rspos, werks, matnr, bdter, CAST(open_qty AS DECIMAL(18,3)) AS open_qty, supply_date,
       CASE WHEN supply_date > bdter THEN supply_date - bdter WHEN supply_date IS NOT NULL THEN 0 END AS days_late
FROM served
