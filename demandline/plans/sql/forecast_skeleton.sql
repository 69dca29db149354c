WITH {{params}}, {{open_lines}}, {{seeds18}}
SELECT werks AS LOCATION, matnr AS MATERIAL, bdart AS DEMAND_TYPE,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_1,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_2,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_3,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_4,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_5,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_6,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_7,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_8,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_9,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_10,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_11,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_12,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_13,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_14,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_15,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_16,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_17,
    CAST(NULL AS DECIMAL(18,3)) AS Current_Month_18,
    TIMESTAMP '2025-06-15 06:00:00' AS "TIMESTAMP"
FROM seeds
