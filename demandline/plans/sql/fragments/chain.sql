chain(material, location, z_date, z_end) AS (
    SELECT DISTINCT material, location, z_date, start_actual + (in_transit + forecasted - requirement_a - requirement_b)
    FROM lob_days, params
    WHERE z_date = as_of AND material IS NOT NULL AND location IS NOT NULL
    UNION
    SELECT DISTINCT l.material, l.location, l.z_date, c.z_end + (l.in_transit + l.forecasted - l.requirement_a - l.requirement_b)
    FROM lob_days AS l
    JOIN chain AS c ON l.material = c.material AND l.location = c.location AND l.z_date = c.z_date + 1
)
