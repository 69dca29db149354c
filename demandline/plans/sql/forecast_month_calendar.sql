WITH {{params}}, {{calendar18}}, {{open_lines}}
SELECT CAST(c.bucket AS INTEGER) AS bucket,
       CASE WHEN c.bucket = 0 THEN 'Current_Month' ELSE 'Current_Month+' || CAST(c.bucket AS VARCHAR) END AS label,
       c.first_day, c.last_day,
       (SELECT COUNT(*) FROM open_lines AS o
        WHERE o.bdter <= c.last_day AND (c.first_day IS NULL OR o.bdter >= c.first_day)) AS lines
FROM calendar AS c
