SELECT rsnum, rspos, COUNT(*) AS copies,
       COUNT(DISTINCT (werks, matnr, bdart, bdter, bdmng, enmng, meins, lgort, aufnr, plnum, xloek, kzear, changed_at)) = 1
       AND COUNT(*) = COUNT(*) AS identical
FROM resb
GROUP BY rsnum, rspos
HAVING COUNT(*) >= 2
