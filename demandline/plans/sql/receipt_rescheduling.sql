WITH RECURSIVE {{params}},
{{chain}},
{{known_days}},
picked AS (
    SELECT d.material, d.location, d.z_date, d.z_end,
           (SELECT MIN(r.forecasted) FROM known_rows AS r
            WHERE r.material = d.material AND r.location = d.location AND r.z_date = d.z_date AND r.z_end = d.z_end) AS forecasted
    FROM known_days AS d
),
bare AS (
    SELECT d.material, d.location, d.z_date,
           d.z_end - COALESCE((SELECT SUM(r.forecasted) FROM picked AS r
                               WHERE r.material = d.material AND r.location = d.location AND r.z_date <= d.z_date AND r.forecasted > 0), 0) AS z_end
    FROM picked AS d
),
receipts AS (
    SELECT r.material, r.location, r.z_date, r.forecasted,
           COALESCE((SELECT SUM(e.forecasted) FROM picked AS e
                     WHERE e.material = r.material AND e.location = r.location AND e.z_date < r.z_date AND e.forecasted > 0), 0) AS earlier
    FROM picked AS r
    WHERE r.forecasted > 0
),
needed AS (
    SELECT r.material, r.location, r.z_date, r.forecasted, MIN(b.z_date) AS needed_on
    FROM receipts AS r
    LEFT JOIN bare AS b ON b.material = r.material AND b.location = r.location AND b.z_end + r.earlier < 0
    GROUP BY r.material, r.location, r.z_date, r.forecasted
)
SELECT material, location, z_date, CAST(forecasted AS DECIMAL(18,3)) AS quantity, needed_on,
       CASE WHEN needed_on IS NULL THEN 'cancel' WHEN needed_on < z_date THEN 'earlier' ELSE 'later' END AS action
FROM needed
WHERE needed_on IS DISTINCT FROM z_date
