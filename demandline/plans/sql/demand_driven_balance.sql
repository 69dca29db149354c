WITH RECURSIVE {{params}},
{{supply}},
{{order_backlog}},
driven AS (
    SELECT l.material, l.location, l.z_date, l.start_actual, l.z_start, l.in_transit + l.forecasted AS received,
           COALESCE((SELECT SUM(n.open_qty) FROM parts_needed AS n
                     WHERE n.werks = l.location AND n.matnr = l.material AND GREATEST(n.bdter, p.as_of) = l.z_date AND n.bdter IS NOT NULL), 0) AS requirement_a,
           COALESCE((SELECT SUM(b.open_qty) FROM order_backlog AS b
                     WHERE b.werks = l.location AND b.matnr = l.material AND GREATEST(b.mbdat, p.as_of) = l.z_date AND b.mbdat IS NOT NULL), 0) AS requirement_b
    FROM lob_days AS l JOIN params AS p ON l.z_date >= p.as_of
),
driven_chain(material, location, z_date, z_end) AS (
    SELECT DISTINCT material, location, z_date, start_actual + received - requirement_a - requirement_b
    FROM driven JOIN params ON z_date = as_of WHERE material IS NOT NULL AND location IS NOT NULL
    UNION
    SELECT DISTINCT d.material, d.location, d.z_date, c.z_end + d.received - d.requirement_a - d.requirement_b
    FROM driven AS d JOIN driven_chain AS c ON d.material = c.material AND d.location = c.location AND d.z_date = c.z_date + 1
)
SELECT d.material, d.location, d.z_date, CAST(d.requirement_a AS DECIMAL(18,3)) AS requirement_a, CAST(d.requirement_b AS DECIMAL(18,3)) AS requirement_b,
       CAST(CASE WHEN d.z_date = p.as_of THEN d.z_start ELSE c.z_end END AS DECIMAL(18,3)) AS z_start,
       CAST(CASE WHEN d.z_date = p.as_of THEN d.start_actual ELSE c.z_end END + d.received - d.requirement_a - d.requirement_b AS DECIMAL(18,3)) AS z_end
FROM driven AS d CROSS JOIN params AS p
LEFT JOIN driven_chain AS c ON c.material = d.material AND c.location = d.location AND c.z_date = d.z_date - 1
