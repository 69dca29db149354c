SELECT * FROM lob_days
