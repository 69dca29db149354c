once_delivered AS (
    SELECT l.vgbel, l.vgpos, SUM(COALESCE(l.lfimg, 0)) AS quantity
    FROM (SELECT DISTINCT vbeln, posnr, vgbel, vgpos, lfimg FROM lips) AS l
    WHERE EXISTS (SELECT 1 FROM likp AS k WHERE k.vbeln = l.vbeln)
    GROUP BY l.vgbel, l.vgpos
),
once_scheduled AS (
    SELECT DISTINCT e.vbeln, e.posnr, e.etenr, i.werks, i.matnr, i.bedae, e.mbdat, e.wmeng, GREATEST(COALESCE(e.wmeng, 0), 0) AS asked,
           COALESCE(e.mbdat, DATE '9999-12-31') AS due
    FROM vbep AS e
    JOIN vbap AS i ON i.vbeln = e.vbeln AND i.posnr = e.posnr
    JOIN vbup AS s ON s.vbeln = e.vbeln AND s.posnr = e.posnr AND s.gbsta IN ('A', 'B')
    JOIN vbak AS h ON h.vbeln = e.vbeln
),
covered AS (
    SELECT s.*, COALESCE((SELECT SUM(b.asked) FROM once_scheduled AS b
                          WHERE b.vbeln = s.vbeln AND b.posnr = s.posnr AND (b.due < s.due OR (b.due = s.due AND b.etenr < s.etenr))), 0) AS earlier,
           GREATEST(COALESCE((SELECT d.quantity FROM once_delivered AS d WHERE d.vgbel = s.vbeln AND d.vgpos = s.posnr), 0), 0) AS delivered
    FROM once_scheduled AS s
),
order_backlog AS (
    SELECT vbeln, posnr, etenr, werks, matnr, bedae, mbdat, wmeng, due, asked - LEAST(asked, GREATEST(delivered - earlier, 0)) AS open_qty
    FROM covered
    WHERE asked > GREATEST(delivered - earlier, 0)
)
