WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{production_cells}}, {{sales_cells}},
grid AS (
    SELECT s.werks, s.matnr, s.bdart, c.bucket,
           COALESCE((SELECT p.quantity FROM production_cells AS p
                     WHERE p.werks = s.werks AND p.matnr = s.matnr AND p.bdart = s.bdart AND p.bucket = c.bucket), 0) AS production,
           COALESCE((SELECT q.quantity FROM sales_cells AS q
                     WHERE q.werks = s.werks AND q.matnr = s.matnr AND q.bedae = s.bdart AND q.bucket = c.bucket), 0) AS sales
    FROM seeds AS s CROSS JOIN calendar AS c
)
SELECT werks AS location, matnr AS material, bdart AS demand_type, CAST(bucket AS INTEGER) AS bucket,
       CAST(production AS DECIMAL(18,3)) AS production,
       CAST(sales AS DECIMAL(18,3)) AS sales,
       CAST(CASE WHEN sales < 0 THEN 0 ELSE sales END AS DECIMAL(18,3)) AS overwrite,
       CAST(CASE WHEN production + sales < 0 THEN 0 ELSE production + sales END AS DECIMAL(18,3)) AS summed
FROM grid
