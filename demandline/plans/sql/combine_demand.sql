WITH {{params}}, {{calendar18}}, {{open_lines}}, {{seeds18}}, {{sales_cells}}
SELECT s.werks AS location, s.matnr AS material, s.bdart AS demand_type, CAST(c.bucket AS INTEGER) AS bucket,
       CAST(COALESCE((SELECT q.quantity FROM sales_cells AS q
                      WHERE q.werks = s.werks AND q.matnr = s.matnr AND q.bedae = s.bdart AND q.bucket = c.bucket), 0)
            AS DECIMAL(18,3)) AS quantity
FROM seeds AS s CROSS JOIN calendar AS c
