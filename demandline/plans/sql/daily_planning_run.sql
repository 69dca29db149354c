WITH RECURSIVE runs(as_of, until) AS (VALUES (DATE '2025-05-31', CAST(NULL AS TIMESTAMPTZ))),
params AS (SELECT as_of FROM runs),
{{run_cells}},
{{chain}},
demand AS (
    SELECT location, COUNT(DISTINCT (material, COALESCE(demand_type, '<none>'))) AS forecast_keys,
           SUM(CASE WHEN bucket = 0 THEN quantity ELSE 0 END) AS due_now, SUM(CASE WHEN bucket > 0 THEN quantity ELSE 0 END) AS due_later
    FROM run_cells GROUP BY location
),
stock AS (
    SELECT l.location, COUNT(DISTINCT l.material) AS materials,
           COUNT(DISTINCT CASE WHEN c.z_end < 0 OR (l.location IS NULL AND l.z_date = p.as_of AND l.start_actual + (l.in_transit + l.forecasted - l.requirement_a - l.requirement_b) < 0)
                               THEN l.material END) AS short_materials
    FROM params AS p JOIN lob_days AS l ON l.z_date >= p.as_of
    LEFT JOIN chain AS c ON c.material = l.material AND c.location = l.location AND c.z_date = l.z_date
    GROUP BY l.location
)
SELECT COALESCE(d.location, s.location) AS location, CAST(COALESCE(d.forecast_keys, 0) AS BIGINT) AS forecast_keys,
       CAST(COALESCE(d.due_now, 0) AS DECIMAL(18,3)) AS due_now, CAST(COALESCE(d.due_later, 0) AS DECIMAL(18,3)) AS due_later,
       CAST(COALESCE(s.materials, 0) AS BIGINT) AS materials, CAST(COALESCE(s.short_materials, 0) AS BIGINT) AS short_materials
FROM demand AS d FULL JOIN stock AS s ON d.location IS NOT DISTINCT FROM s.location
