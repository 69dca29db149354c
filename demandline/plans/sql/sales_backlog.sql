WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT werks AS location, matnr AS material, bedae AS demand_type, CAST(quantity AS DECIMAL(18,3)) AS quantity
FROM sales_cells WHERE bucket = 0
