run_months AS (
    SELECT r.as_of, r.until, n AS bucket,
           CASE WHEN n > 0 THEN CAST(date_trunc('month', r.as_of) + to_months(n) AS DATE) END AS first_day,
           CAST(date_trunc('month', r.as_of) + to_months(n) AS DATE) AS month_start,
           CAST(last_day(date_trunc('month', r.as_of) + to_months(n)) AS DATE) AS last_day
    FROM runs AS r, range(0, 19) AS t(n)
),
{{open_lines}},
run_seeds AS (
    SELECT DISTINCT r.as_of, o.werks, o.matnr, o.bdart
    FROM open_lines AS o JOIN runs AS r ON r.until IS NULL OR o.changed_at < r.until
    WHERE o.matnr <> '' AND o.bdmng <> 0
      AND o.bdter BETWEEN CAST(r.as_of - INTERVAL 1 YEAR AS DATE) AND CAST(r.as_of + INTERVAL 18 MONTH AS DATE)
),
run_delivered AS (
    SELECT r.as_of, l.vgbel, l.vgpos, COALESCE(SUM(l.lfimg), 0) AS delivered
    FROM lips AS l JOIN likp AS k ON k.vbeln = l.vbeln JOIN runs AS r ON r.until IS NULL OR l.ingested_at < r.until
    GROUP BY r.as_of, l.vgbel, l.vgpos
),
run_lines AS (
    SELECT DISTINCT m.as_of, m.bucket, i.werks, i.matnr, i.bedae, e.vbeln, e.posnr, e.wmeng, COALESCE(d.delivered, 0) AS delivered
    FROM vbep AS e
    JOIN run_months AS m ON e.mbdat <= m.last_day AND (m.first_day IS NULL OR e.mbdat >= m.first_day)
                        AND (m.until IS NULL OR e.ingested_at < m.until)
    JOIN vbap AS i ON i.vbeln = e.vbeln AND i.posnr = e.posnr
    LEFT JOIN run_delivered AS d ON d.as_of = m.as_of AND d.vgbel = e.vbeln AND d.vgpos = e.posnr
    WHERE EXISTS (SELECT 1 FROM vbup AS s WHERE s.vbeln = e.vbeln AND s.posnr = e.posnr AND s.gbsta IN ('A', 'B'))
      AND EXISTS (SELECT 1 FROM vbak AS h WHERE h.vbeln = e.vbeln)
),
run_netted AS (
    SELECT as_of, werks, matnr, bedae, bucket, SUM(wmeng) - delivered AS open_qty
    FROM run_lines
    GROUP BY as_of, werks, matnr, bedae, bucket, delivered
),
run_sales AS (
    SELECT as_of, werks, matnr, bedae, bucket, SUM(open_qty) AS quantity FROM run_netted GROUP BY as_of, werks, matnr, bedae, bucket
),
run_cells AS (
    SELECT s.as_of, s.werks AS location, s.matnr AS material, s.bdart AS demand_type, m.bucket, m.month_start,
           CASE WHEN c.quantity > 0 THEN c.quantity ELSE 0 END AS quantity
    FROM run_seeds AS s
    JOIN run_months AS m ON m.as_of = s.as_of
    LEFT JOIN run_sales AS c ON c.as_of = s.as_of AND c.bucket = m.bucket
                            AND c.werks = s.werks AND c.matnr = s.matnr AND c.bedae = s.bdart
)
