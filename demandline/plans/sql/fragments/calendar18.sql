calendar AS (
    SELECT n AS bucket,
           CASE WHEN n = 0 THEN NULL ELSE CAST(date_trunc('month', p.as_of) + to_months(n) AS DATE) END AS first_day,
           CAST(last_day(date_trunc('month', p.as_of) + to_months(n)) AS DATE) AS last_day
    FROM range(0, 19) AS t(n), params AS p
)
