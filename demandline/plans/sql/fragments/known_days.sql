known_rows AS (
    SELECT l.material, l.location, l.z_date, l.forecasted, l.in_transit,
           CASE WHEN l.z_date = p.as_of THEN l.start_actual ELSE c.z_end END + (l.in_transit + l.forecasted - l.requirement_a - l.requirement_b) AS z_end
    FROM lob_days AS l JOIN params AS p ON l.z_date >= p.as_of
    LEFT JOIN chain AS c ON c.material = l.material AND c.location = l.location AND c.z_date = l.z_date - 1
    WHERE l.material IS NOT NULL AND l.location IS NOT NULL
),
known_days AS (
    SELECT material, location, z_date, MIN(z_end) AS z_end FROM known_rows WHERE z_end IS NOT NULL GROUP BY material, location, z_date
)
