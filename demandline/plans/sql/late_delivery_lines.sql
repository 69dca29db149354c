SELECT vbeln, posnr, vgbel, vgpos, lfimg, erdat, ingested_at,
       CAST(CAST(timezone('UTC', ingested_at) AS DATE) - erdat AS INTEGER) AS days_late
FROM lips
WHERE CAST(timezone('UTC', ingested_at) AS DATE) - erdat >= 2
