SELECT e.vbeln, e.posnr, e.etenr, i.werks, i.matnr, i.bedae, e.mbdat, e.wmeng
FROM vbep AS e
JOIN vbap AS i ON e.vbeln = i.vbeln AND e.posnr = i.posnr
JOIN vbup AS s ON s.vbeln = e.vbeln AND s.posnr = e.posnr AND s.gbsta IN ('A', 'B')
JOIN vbak AS h ON h.vbeln = e.vbeln
