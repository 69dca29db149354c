WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT werks AS location, matnr AS material, bedae AS demand_type, CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS DECIMAL(18,3)) AS quantity
FROM sales_cells
