WITH {{params}},
prior AS (
    SELECT material, location, CAST(z_date + INTERVAL 1 DAY AS DATE) AS z_date,
           COUNT(DISTINCT z_end) + MAX(CASE WHEN z_end IS NULL THEN 1 ELSE 0 END) AS stored_values
    FROM lob_days
    WHERE material IS NOT NULL AND location IS NOT NULL AND z_date IS NOT NULL
    GROUP BY material, location, z_date
)
SELECT p.material, p.location, p.z_date, CAST(p.stored_values AS BIGINT) AS stored_values
FROM prior AS p, params
WHERE p.stored_values >= 2
  AND p.z_date > params.as_of
  AND EXISTS (SELECT 1 FROM lob_days AS l
              WHERE l.material = p.material AND l.location = p.location AND l.z_date = p.z_date)
