WITH {{params}}, {{calendar18}}
SELECT e.vbeln, e.posnr, e.etenr, i.werks, i.matnr, i.bedae, CAST(c.bucket AS INTEGER) AS bucket, e.wmeng,
       CAST((SELECT COALESCE(SUM(l.lfimg), 0) FROM lips AS l JOIN likp AS k ON l.vbeln = k.vbeln
             WHERE l.vgbel = e.vbeln AND l.vgpos = e.posnr) AS DECIMAL(18,3)) AS delivered
FROM vbep AS e
JOIN vbap AS i ON e.vbeln = i.vbeln AND e.posnr = i.posnr
JOIN vbup AS s ON s.vbeln = e.vbeln AND s.posnr = e.posnr AND s.gbsta IN ('A', 'B')
JOIN vbak AS h ON h.vbeln = e.vbeln
JOIN calendar AS c ON e.mbdat <= c.last_day AND (c.first_day IS NULL OR e.mbdat >= c.first_day)
