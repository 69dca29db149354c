WITH {{params}}, {{calendar18}}, {{open_lines}}, {{production_cells}}
SELECT werks AS location, matnr AS material, bdart AS demand_type, CAST(quantity AS DECIMAL(18,3)) AS quantity
FROM production_cells WHERE bucket = 0
