WITH {{params}}, {{calendar18}}, {{sales_cells}}
SELECT s.vbeln, s.posnr, CAST(d.delivered AS DECIMAL(18,3)) AS delivered, COUNT(DISTINCT s.bucket) AS buckets
FROM sched AS s JOIN item_delivered AS d ON s.vbeln = d.vbeln AND s.posnr = d.posnr
WHERE d.delivered > 0
GROUP BY s.vbeln, s.posnr, d.delivered
HAVING COUNT(DISTINCT s.bucket) >= 2
