WITH {{params}}
SELECT l.material, l.location, l.z_date,
       (SELECT DISTINCT p.z_end FROM lob_days AS p
        WHERE p.material = l.material AND p.location = l.location AND p.z_date = l.z_date - 1) AS z_start
FROM lob_days AS l, params
WHERE l.z_date > as_of
