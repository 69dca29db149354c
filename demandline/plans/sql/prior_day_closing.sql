SELECT DISTINCT CAST(z_date + INTERVAL 1 DAY AS DATE) AS z_date, material, location, z_end
FROM lob_days WHERE z_date IS NOT NULL
