WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT DISTINCT werks AS location, matnr AS material, bedae AS demand_type, CAST(bucket AS INTEGER) AS bucket,
       vbeln, posnr, wmeng
FROM sched
