SELECT material, location, z_date, CAST((in_transit + forecasted - requirement_a - requirement_b) AS DECIMAL(18,3)) AS net FROM lob_days WHERE z_date IS NOT NULL
