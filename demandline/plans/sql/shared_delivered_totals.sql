WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT s.werks AS location, s.matnr AS material, s.bedae AS demand_type, CAST(s.bucket AS INTEGER) AS bucket,
       CAST(d.delivered AS DECIMAL(18,3)) AS delivered, COUNT(DISTINCT (s.vbeln, s.posnr)) AS items
FROM sched AS s JOIN item_delivered AS d ON s.vbeln = d.vbeln AND s.posnr = d.posnr
WHERE d.delivered <> 0
GROUP BY s.werks, s.matnr, s.bedae, s.bucket, d.delivered
HAVING COUNT(DISTINCT (s.vbeln, s.posnr)) >= 2
