WITH RECURSIVE {{params}},
chain(material, location, z_date, z_end) AS (
    SELECT DISTINCT material, location, z_date, start_actual + (in_transit + forecasted - requirement_a - requirement_b)
    FROM lob_days, params
    WHERE z_date = as_of AND material IS NOT NULL AND location IS NOT NULL
    UNION
    SELECT DISTINCT l.material, l.location, l.z_date, c.z_end + (l.in_transit + l.forecasted - l.requirement_a - l.requirement_b)
    FROM lob_days AS l
    JOIN chain AS c ON l.material = c.material AND l.location = c.location AND l.z_date = c.z_date + 1
),
rolled AS (
    SELECT l.material, l.location, l.z_date, l.start_actual, l.in_transit, l.forecasted, l.requirement_a, l.requirement_b,
           CAST((in_transit + forecasted - requirement_a - requirement_b) AS DECIMAL(18,3)) AS net,
           CASE WHEN l.z_date IS NULL OR l.z_date <= p.as_of THEN l.z_start
                ELSE (SELECT c.z_end FROM chain AS c WHERE c.material = l.material AND c.location = l.location
                      AND c.z_date = l.z_date - 1) END AS new_start,
           CASE WHEN l.z_date IS NULL OR l.z_date < p.as_of THEN l.z_end
                WHEN l.z_date = p.as_of THEN l.start_actual + (in_transit + forecasted - requirement_a - requirement_b)
                ELSE (SELECT c.z_end FROM chain AS c WHERE c.material = l.material AND c.location = l.location
                      AND c.z_date = l.z_date - 1) + (in_transit + forecasted - requirement_a - requirement_b) END AS new_end
    FROM lob_days AS l, params AS p
)
,
days AS (
    SELECT DISTINCT material, location, z_date, CAST(new_start AS DECIMAL(18,3)) AS z_start,
           CAST(new_end AS DECIMAL(18,3)) AS z_end
    FROM rolled, params
    WHERE z_date >= as_of AND material IS NOT NULL AND location IS NOT NULL
)

SELECT location, z_date, COUNT(*) AS materials, COUNT(z_end) AS known, COUNT(CASE WHEN z_end < 0 THEN 1 END) AS short,
       CAST(SUM(z_end) AS DECIMAL(18,3)) AS total_end
FROM days GROUP BY location, z_date
