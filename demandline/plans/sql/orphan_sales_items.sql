SELECT DISTINCT i.vbeln, i.posnr,
       NOT EXISTS (SELECT 1 FROM vbak AS h WHERE h.vbeln = i.vbeln) AS missing_header,
       NOT EXISTS (SELECT 1 FROM vbup AS s WHERE s.vbeln = i.vbeln AND s.posnr = i.posnr) AS missing_status
FROM vbap AS i
WHERE NOT EXISTS (SELECT 1 FROM vbak AS h WHERE h.vbeln = i.vbeln)
   OR NOT EXISTS (SELECT 1 FROM vbup AS s WHERE s.vbeln = i.vbeln AND s.posnr = i.posnr)
