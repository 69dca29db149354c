WITH d AS (
    SELECT l.vgbel, l.vgpos, SUM(l.lfimg) AS delivered
    FROM lips AS l JOIN likp AS k ON l.vbeln = k.vbeln
    GROUP BY l.vgbel, l.vgpos
)
SELECT i.vbeln, i.posnr, i.matnr, i.kwmeng, CAST(d.delivered AS DECIMAL(18,3)) AS delivered,
       CAST(d.delivered - i.kwmeng AS DECIMAL(18,3)) AS excess
FROM vbap AS i JOIN d ON d.vgbel = i.vbeln AND d.vgpos = i.posnr
WHERE i.kwmeng IS NOT NULL AND d.delivered > i.kwmeng
