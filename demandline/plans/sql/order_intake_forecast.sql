WITH taught(trained_to, first_month, months) AS (VALUES (DATE '2025-05-31', DATE '2025-06-01', 19), (DATE '2024-11-30', DATE '2024-12-01', 6)),
intake AS (
    SELECT i.matnr AS material, h.erdat, i.kwmeng FROM vbap AS i JOIN vbak AS h ON h.vbeln = i.vbeln WHERE i.matnr IS NOT NULL AND i.kwmeng IS NOT NULL
),
expected AS (
    SELECT i.material, t.trained_to, t.first_month, t.months,
           GREATEST(COALESCE(SUM(CASE WHEN i.erdat > last_day(t.trained_to - INTERVAL 12 MONTH) THEN i.kwmeng END), 0), 0) / 12.0 AS quantity
    FROM intake AS i JOIN taught AS t ON i.erdat <= t.trained_to
    GROUP BY i.material, t.trained_to, t.first_month, t.months
),
months AS (
    SELECT e.material, CAST(e.first_month + to_months(CAST(n AS INT)) AS DATE) AS month_start, e.trained_to, e.quantity
    FROM expected AS e, range(0, 19) AS r(n)
    WHERE n < e.months
)
SELECT material, month_start, trained_to, CAST(quantity AS DOUBLE) AS quantity,
       CASE WHEN trained_to = DATE '2024-11-30'
            THEN CAST(COALESCE((SELECT SUM(i.kwmeng) FROM intake AS i WHERE i.material = m.material AND date_trunc('month', i.erdat) = m.month_start), 0) AS DECIMAL(18,3)) END AS actual
FROM months AS m
