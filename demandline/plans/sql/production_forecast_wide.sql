WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{production_cells}}
SELECT s.werks AS LOCATION, s.matnr AS MATERIAL, s.bdart AS DEMAND_TYPE,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 0 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 1 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_1,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 2 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_2,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 3 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_3,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 4 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_4,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 5 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_5,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 6 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_6,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 7 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_7,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 8 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_8,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 9 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_9,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 10 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_10,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 11 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_11,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 12 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_12,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 13 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_13,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 14 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_14,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 15 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_15,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 16 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_16,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 17 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_17,
    CAST(COALESCE(SUM(CASE WHEN p.bucket = 18 THEN p.quantity END), 0) AS DECIMAL(18,3)) AS Current_Month_18
FROM seeds AS s
LEFT JOIN production_cells AS p ON p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart
GROUP BY s.werks, s.matnr, s.bdart
