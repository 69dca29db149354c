params AS (
    SELECT DATE '2025-06-15' AS as_of
)
