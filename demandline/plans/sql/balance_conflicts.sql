WITH RECURSIVE {{params}},
steps AS (
    SELECT material, location, z_date,
           CASE WHEN z_date = as_of THEN start_actual ELSE 0 END + (in_transit + forecasted - requirement_a - requirement_b) AS step
    FROM lob_days, params
    WHERE z_date >= as_of AND material IS NOT NULL AND location IS NOT NULL
),
days AS (SELECT material, location, z_date, MIN(step) AS step FROM steps GROUP BY material, location, z_date),
carried(material, location, z_date, z_end) AS (
    SELECT material, location, z_date, step FROM days, params WHERE z_date = as_of
    UNION ALL
    SELECT d.material, d.location, d.z_date, c.z_end + d.step
    FROM days AS d JOIN carried AS c ON d.material = c.material AND d.location = c.location AND d.z_date = c.z_date + 1
),
closings AS (
    SELECT s.material, s.location, s.z_date, CASE WHEN s.z_date = p.as_of THEN s.step ELSE c.z_end + s.step END AS z_end
    FROM steps AS s CROSS JOIN params AS p
    LEFT JOIN carried AS c ON c.material = s.material AND c.location = s.location AND c.z_date = s.z_date - 1
)
SELECT d.material, d.location, d.z_date,
       CAST(COUNT(DISTINCT c.z_end) + MAX(CASE WHEN c.z_end IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS values
FROM days AS d JOIN closings AS c ON c.material = d.material AND c.location = d.location AND c.z_date = d.z_date - 1
GROUP BY d.material, d.location, d.z_date
HAVING COUNT(DISTINCT c.z_end) + MAX(CASE WHEN c.z_end IS NULL THEN 1 ELSE 0 END) >= 2
