WITH {{order_backlog}}
SELECT vbeln, posnr, etenr, werks, matnr, bedae, mbdat, wmeng, CAST(open_qty AS DECIMAL(18,3)) AS open_qty
FROM order_backlog
