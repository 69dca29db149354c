WITH {{params}}
SELECT DISTINCT z_date FROM lob_days, params WHERE z_date > as_of ORDER BY z_date
