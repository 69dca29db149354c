WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{production_cells}}, {{sales_cells}},
cells AS (
    SELECT s.werks, s.matnr, s.bdart,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 0), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 0), 0) AS v0,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 1), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 1), 0) AS v1,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 2), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 2), 0) AS v2,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 3), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 3), 0) AS v3,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 4), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 4), 0) AS v4,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 5), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 5), 0) AS v5,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 6), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 6), 0) AS v6,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 7), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 7), 0) AS v7,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 8), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 8), 0) AS v8,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 9), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 9), 0) AS v9,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 10), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 10), 0) AS v10,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 11), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 11), 0) AS v11,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 12), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 12), 0) AS v12,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 13), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 13), 0) AS v13,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 14), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 14), 0) AS v14,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 15), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 15), 0) AS v15,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 16), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 16), 0) AS v16,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 17), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 17), 0) AS v17,
        COALESCE((SELECT p.quantity FROM production_cells AS p WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = 18), 0) + COALESCE((SELECT c.quantity FROM sales_cells AS c WHERE c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart AND c.bucket = 18), 0) AS v18
    FROM seeds AS s
)
SELECT werks AS LOCATION, matnr AS MATERIAL, bdart AS DEMAND_TYPE,
    CAST(CASE WHEN v0 < 0 THEN 0 ELSE v0 END AS DECIMAL(18,3)) AS Current_Month,
    CAST(CASE WHEN v1 < 0 THEN 0 ELSE v1 END AS DECIMAL(18,3)) AS Current_Month_1,
    CAST(CASE WHEN v2 < 0 THEN 0 ELSE v2 END AS DECIMAL(18,3)) AS Current_Month_2,
    CAST(CASE WHEN v3 < 0 THEN 0 ELSE v3 END AS DECIMAL(18,3)) AS Current_Month_3,
    CAST(CASE WHEN v4 < 0 THEN 0 ELSE v4 END AS DECIMAL(18,3)) AS Current_Month_4,
    CAST(CASE WHEN v5 < 0 THEN 0 ELSE v5 END AS DECIMAL(18,3)) AS Current_Month_5,
    CAST(CASE WHEN v6 < 0 THEN 0 ELSE v6 END AS DECIMAL(18,3)) AS Current_Month_6,
    CAST(CASE WHEN v7 < 0 THEN 0 ELSE v7 END AS DECIMAL(18,3)) AS Current_Month_7,
    CAST(CASE WHEN v8 < 0 THEN 0 ELSE v8 END AS DECIMAL(18,3)) AS Current_Month_8,
    CAST(CASE WHEN v9 < 0 THEN 0 ELSE v9 END AS DECIMAL(18,3)) AS Current_Month_9,
    CAST(CASE WHEN v10 < 0 THEN 0 ELSE v10 END AS DECIMAL(18,3)) AS Current_Month_10,
    CAST(CASE WHEN v11 < 0 THEN 0 ELSE v11 END AS DECIMAL(18,3)) AS Current_Month_11,
    CAST(CASE WHEN v12 < 0 THEN 0 ELSE v12 END AS DECIMAL(18,3)) AS Current_Month_12,
    CAST(CASE WHEN v13 < 0 THEN 0 ELSE v13 END AS DECIMAL(18,3)) AS Current_Month_13,
    CAST(CASE WHEN v14 < 0 THEN 0 ELSE v14 END AS DECIMAL(18,3)) AS Current_Month_14,
    CAST(CASE WHEN v15 < 0 THEN 0 ELSE v15 END AS DECIMAL(18,3)) AS Current_Month_15,
    CAST(CASE WHEN v16 < 0 THEN 0 ELSE v16 END AS DECIMAL(18,3)) AS Current_Month_16,
    CAST(CASE WHEN v17 < 0 THEN 0 ELSE v17 END AS DECIMAL(18,3)) AS Current_Month_17,
    CAST(CASE WHEN v18 < 0 THEN 0 ELSE v18 END AS DECIMAL(18,3)) AS Current_Month_18,
    TIMESTAMP '2025-06-15 06:00:00' AS "TIMESTAMP"
FROM cells
