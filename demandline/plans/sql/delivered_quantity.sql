SELECT l.vgbel AS vbeln, l.vgpos AS posnr, CAST(SUM(l.lfimg) AS DECIMAL(18,3)) AS delivered
FROM lips AS l JOIN likp AS k ON l.vbeln = k.vbeln
WHERE l.vgbel IS NOT NULL AND l.vgpos IS NOT NULL
GROUP BY l.vgbel, l.vgpos
