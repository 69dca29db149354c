WITH {{params}},
days AS (SELECT DISTINCT material, location, z_date FROM lob_days
         WHERE material IS NOT NULL AND location IS NOT NULL AND z_date IS NOT NULL)
SELECT d.material, d.location, d.z_date,
       (SELECT MAX(e.z_date) FROM days AS e
        WHERE e.material = d.material AND e.location = d.location AND e.z_date < d.z_date) AS previous_date,
       CAST(d.z_date - (SELECT MAX(e.z_date) FROM days AS e
        WHERE e.material = d.material AND e.location = d.location AND e.z_date < d.z_date) - 1 AS INTEGER) AS missing_days
FROM days AS d, params
WHERE d.z_date > as_of
  AND NOT EXISTS (SELECT 1 FROM days AS e WHERE e.material = d.material AND e.location = d.location
                  AND e.z_date = d.z_date - 1)
