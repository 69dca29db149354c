WITH {{params}}
SELECT material, location, z_date, start_actual, in_transit, forecasted, requirement_a, requirement_b, z_start,
       CAST(start_actual + (in_transit + forecasted - requirement_a - requirement_b) AS DECIMAL(18,3)) AS z_end
FROM lob_days, params WHERE z_date = as_of
