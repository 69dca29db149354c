WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{sales_cells}}
SELECT s.werks AS LOCATION, s.matnr AS MATERIAL, s.bdart AS DEMAND_TYPE,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 0 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 0 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 1 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 1 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_1,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 2 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 2 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_2,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 3 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 3 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_3,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 4 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 4 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_4,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 5 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 5 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_5,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 6 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 6 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_6,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 7 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 7 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_7,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 8 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 8 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_8,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 9 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 9 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_9,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 10 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 10 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_10,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 11 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 11 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_11,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 12 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 12 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_12,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 13 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 13 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_13,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 14 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 14 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_14,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 15 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 15 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_15,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 16 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 16 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_16,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 17 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 17 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_17,
    CAST(CASE WHEN COALESCE(MAX(CASE WHEN c.bucket = 18 THEN c.quantity END), 0) < 0 THEN 0 ELSE COALESCE(MAX(CASE WHEN c.bucket = 18 THEN c.quantity END), 0) END AS DECIMAL(18,3)) AS Current_Month_18,
    TIMESTAMP '2025-06-15 06:00:00' AS "TIMESTAMP"
FROM seeds AS s
LEFT JOIN sales_cells AS c ON c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart
GROUP BY s.werks, s.matnr, s.bdart
