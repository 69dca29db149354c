SELECT k.vbeln, COUNT(*) AS copies,
       COUNT(DISTINCT (k.lfart, k.erdat, k.wadat_ist)) = 1 AS identical,
       (SELECT COUNT(*) FROM lips AS l WHERE l.vbeln = k.vbeln) AS lines
FROM likp AS k
GROUP BY k.vbeln
HAVING COUNT(*) >= 2
