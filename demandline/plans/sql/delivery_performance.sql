WITH {{params}},
due_lines AS (
    SELECT DISTINCT vbeln, posnr, etenr, edatu, wmeng FROM vbep, params WHERE wmeng > 0 AND edatu < as_of
),
issues AS (
    SELECT l.vgbel, l.vgpos, k.wadat_ist, SUM(COALESCE(l.lfimg, 0)) AS quantity
    FROM (SELECT DISTINCT vbeln, posnr, vgbel, vgpos, lfimg FROM lips) AS l JOIN (SELECT DISTINCT vbeln, wadat_ist FROM likp) AS k ON k.vbeln = l.vbeln, params
    WHERE k.wadat_ist <= as_of
    GROUP BY l.vgbel, l.vgpos, k.wadat_ist
),
stock_of AS (
    SELECT a.vgbel, a.vgpos, a.wadat_ist, (SELECT SUM(b.quantity) FROM issues AS b WHERE b.vgbel = a.vgbel AND b.vgpos = a.vgpos AND b.wadat_ist <= a.wadat_ist) AS total
    FROM issues AS a
),
judged AS (
    SELECT d.vbeln, d.edatu,
           COALESCE((SELECT SUM(i.quantity) FROM issues AS i WHERE i.vgbel = d.vbeln AND i.vgpos = d.posnr AND i.wadat_ist <= d.edatu), 0) >= d.due AS in_time,
           EXISTS (SELECT 1 FROM stock_of AS s WHERE s.vgbel = d.vbeln AND s.vgpos = d.posnr AND s.wadat_ist > d.edatu AND s.total >= d.due) AS later
    FROM (SELECT l.*, (SELECT SUM(e.wmeng) FROM due_lines AS e WHERE e.vbeln = l.vbeln AND e.posnr = l.posnr AND e.edatu <= l.edatu) AS due FROM due_lines AS l) AS d
)
SELECT h.kunnr, CAST(date_trunc('month', j.edatu) AS DATE) AS month_start, COUNT(*) AS lines, COUNT(*) FILTER (WHERE in_time) AS on_time,
       COUNT(*) FILTER (WHERE NOT in_time AND later) AS late, COUNT(*) FILTER (WHERE NOT in_time AND NOT later) AS missing
FROM judged AS j LEFT JOIN vbak AS h ON h.vbeln = j.vbeln
GROUP BY h.kunnr, month_start
