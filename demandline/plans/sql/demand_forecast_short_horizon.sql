WITH {{params}}, {{calendar6}}, {{open_lines}}, {{seeds6}}, {{sales_cells}}
SELECT s.werks AS LOCATION, s.matnr AS MATERIAL, s.bdart AS DEMAND_TYPE,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 0 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 0 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 1 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 1 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_1,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 2 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 2 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_2,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 3 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 3 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_3,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 4 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 4 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_4,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 5 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 5 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_5,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 6 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 6 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_6,
    TIMESTAMP '2025-06-15 06:00:00' AS "TIMESTAMP"
FROM seeds AS s
LEFT JOIN sales_cells AS c ON c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart
GROUP BY s.werks, s.matnr, s.bdart
