SELECT material, location, z_date, COUNT(*) AS copies,
       COUNT(DISTINCT (start_actual, in_transit, forecasted, requirement_a, requirement_b, z_start, z_end)) = 1 AS identical
FROM lob_days
GROUP BY material, location, z_date
HAVING COUNT(*) >= 2
