{{open_lines}},
parts_needed AS (
    SELECT DISTINCT rsnum, rspos, werks, matnr, bdter, bdmng - enmng AS open_qty FROM open_lines WHERE bdmng > enmng
),
received AS (
    SELECT location AS werks, material AS matnr, z_date,
           SUM(CASE WHEN z_date = as_of THEN COALESCE(start_actual, 0) ELSE 0 END + COALESCE(in_transit, 0) + COALESCE(forecasted, 0)) AS quantity
    FROM (SELECT DISTINCT * FROM lob_days) AS l, params
    WHERE z_date >= as_of
    GROUP BY location, material, z_date
),
supply AS (
    SELECT werks, matnr, z_date, SUM(quantity) OVER (PARTITION BY werks, matnr ORDER BY z_date) AS total FROM received
)
