WITH RECURSIVE {{params}},
{{chain}},
{{known_days}}
SELECT d.material, d.location, d.z_date, CAST(d.z_end AS DECIMAL(18,3)) AS z_end, CAST(GREATEST(0, MIN(e.z_end)) AS DECIMAL(18,3)) AS available
FROM known_days AS d JOIN known_days AS e ON e.material = d.material AND e.location = d.location AND e.z_date >= d.z_date
GROUP BY d.material, d.location, d.z_date, d.z_end
