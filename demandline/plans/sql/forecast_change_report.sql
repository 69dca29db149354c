WITH runs(as_of, until) AS (VALUES (DATE '2025-05-15', CAST(NULL AS TIMESTAMPTZ)), (DATE '2025-06-15', NULL)),
{{run_cells}},
keys AS (SELECT DISTINCT location, material, demand_type, month_start FROM run_cells WHERE month_start BETWEEN DATE '2025-06-01' AND DATE '2026-11-01'),
sides AS (
    SELECT k.*,
           (SELECT SUM(quantity) FROM run_cells AS c
            WHERE c.as_of = DATE '2025-05-15' AND (c.month_start = k.month_start OR (c.month_start = DATE '2025-05-01' AND k.month_start = DATE '2025-06-01'))
              AND c.location IS NOT DISTINCT FROM k.location AND c.material = k.material AND c.demand_type IS NOT DISTINCT FROM k.demand_type) AS previous,
           (SELECT SUM(quantity) FROM run_cells AS c
            WHERE c.as_of = DATE '2025-06-15' AND c.month_start = k.month_start
              AND c.location IS NOT DISTINCT FROM k.location AND c.material = k.material AND c.demand_type IS NOT DISTINCT FROM k.demand_type) AS current
    FROM keys AS k
)
SELECT location, material, demand_type, month_start,
       CAST(COALESCE(previous, 0) AS DECIMAL(18,3)) AS previous, CAST(COALESCE(current, 0) AS DECIMAL(18,3)) AS current,
       CAST(COALESCE(current, 0) - COALESCE(previous, 0) AS DECIMAL(18,3)) AS change,
       CASE WHEN previous IS NULL THEN 'added' WHEN current IS NULL THEN 'removed' ELSE 'kept' END AS key_status
FROM sides
WHERE COALESCE(previous, 0) <> COALESCE(current, 0)
