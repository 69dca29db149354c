WITH {{params}}, {{open_lines}}, {{seeds18}}
SELECT werks AS location, matnr AS material, bdart AS demand_type FROM seeds
