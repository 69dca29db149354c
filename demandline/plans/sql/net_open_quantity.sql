WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT werks AS location, matnr AS material, bedae AS demand_type, CAST(bucket AS INTEGER) AS bucket,
       CAST(delivered AS DECIMAL(18,3)) AS delivered, CAST(open_qty AS DECIMAL(18,3)) AS "open"
FROM netted
