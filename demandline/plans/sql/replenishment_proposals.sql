WITH RECURSIVE {{params}},
{{chain}},
{{known_days}},
totals AS (
    SELECT d.material, d.location, d.z_date, GREATEST(0, MAX(-e.z_end)) AS total
    FROM known_days AS d JOIN known_days AS e ON e.material = d.material AND e.location = d.location AND e.z_date <= d.z_date
    GROUP BY d.material, d.location, d.z_date
),
steps AS (
    SELECT t.material, t.location, t.z_date, t.total,
           COALESCE((SELECT MAX(b.total) FROM totals AS b WHERE b.material = t.material AND b.location = t.location AND b.z_date < t.z_date), 0) AS before
    FROM totals AS t
)
SELECT material, location, z_date, CAST(total - before AS DECIMAL(18,3)) AS quantity, CAST(total AS DECIMAL(18,3)) AS total
FROM steps
WHERE total > before
