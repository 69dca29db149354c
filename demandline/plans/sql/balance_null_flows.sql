WITH {{params}}
SELECT material, location, z_date,
       concat_ws(',',
           CASE WHEN z_date = as_of AND start_actual IS NULL THEN 'start_actual' END,
           CASE WHEN in_transit IS NULL THEN 'in_transit' END,
           CASE WHEN forecasted IS NULL THEN 'forecasted' END,
           CASE WHEN requirement_a IS NULL THEN 'requirement_a' END,
           CASE WHEN requirement_b IS NULL THEN 'requirement_b' END) AS null_fields
FROM lob_days, params
WHERE z_date >= as_of
  AND ((z_date = as_of AND start_actual IS NULL) OR in_transit IS NULL OR forecasted IS NULL
       OR requirement_a IS NULL OR requirement_b IS NULL)
