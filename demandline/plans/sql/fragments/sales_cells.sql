open_items AS (
    SELECT i.vbeln, i.posnr, i.werks, i.matnr, i.bedae
    FROM vbap AS i
    WHERE EXISTS (SELECT 1 FROM vbup AS s WHERE s.vbeln = i.vbeln AND s.posnr = i.posnr AND s.gbsta IN ('A', 'B'))
      AND EXISTS (SELECT 1 FROM vbak AS h WHERE h.vbeln = i.vbeln)
),
sched AS (
    SELECT e.vbeln, e.posnr, i.werks, i.matnr, i.bedae, c.bucket, e.wmeng
    FROM vbep AS e
    JOIN open_items AS i ON e.vbeln = i.vbeln AND e.posnr = i.posnr
    JOIN calendar AS c ON e.mbdat <= c.last_day AND (c.first_day IS NULL OR e.mbdat >= c.first_day)
),
item_delivered AS (
    SELECT it.vbeln, it.posnr,
           (SELECT COALESCE(SUM(l.lfimg), 0)
            FROM lips AS l JOIN likp AS k ON l.vbeln = k.vbeln
            WHERE l.vgbel = it.vbeln AND l.vgpos = it.posnr) AS delivered
    FROM (SELECT DISTINCT vbeln, posnr FROM sched) AS it
),
netted AS (
    SELECT werks, matnr, bedae, bucket, delivered, SUM(wmeng) - delivered AS open_qty
    FROM (
        SELECT DISTINCT s.werks, s.matnr, s.bedae, s.bucket, s.vbeln, s.posnr, s.wmeng, d.delivered
        FROM sched AS s JOIN item_delivered AS d ON s.vbeln = d.vbeln AND s.posnr = d.posnr
    ) AS q
    GROUP BY werks, matnr, bedae, bucket, delivered
),
sales_cells AS (
    SELECT werks, matnr, bedae, bucket, COALESCE(SUM(open_qty), 0) AS quantity
    FROM netted
    GROUP BY werks, matnr, bedae, bucket
)
