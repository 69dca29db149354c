WITH RECURSIVE {{params}},
{{chain}},
{{known_days}},
picked AS (
    SELECT d.material, d.location, d.z_date, d.z_end,
           (SELECT MAX(r.in_transit + r.forecasted) FROM known_rows AS r
            WHERE r.material = d.material AND r.location = d.location AND r.z_date = d.z_date AND r.z_end = d.z_end) AS receipts
    FROM known_days AS d
),
delayed AS (
    SELECT n.delay_days, d.material, d.location, d.z_date, d.z_end, d.z_end - SUM(r.receipts) AS late_end
    FROM picked AS d CROSS JOIN (VALUES (7), (14), (28)) AS n(delay_days)
    JOIN picked AS r ON r.material = d.material AND r.location = d.location AND r.z_date BETWEEN d.z_date - n.delay_days + 1 AND d.z_date
    GROUP BY n.delay_days, d.material, d.location, d.z_date, d.z_end
)
SELECT delay_days, material, location, MIN(z_date) FILTER (WHERE late_end < 0) AS first_date, COUNT(*) FILTER (WHERE late_end < 0) AS shortage_days,
       CAST(MIN(late_end) AS DECIMAL(18,3)) AS lowest, MIN(z_date) FILTER (WHERE z_end < 0) AS planned_first_date
FROM delayed
GROUP BY delay_days, material, location
HAVING MIN(late_end) < 0
