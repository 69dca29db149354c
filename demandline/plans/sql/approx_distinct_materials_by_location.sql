SELECT werks AS location, CAST(COUNT(DISTINCT matnr) AS DOUBLE) AS materials FROM resb GROUP BY werks
