SELECT rsnum, rspos,
       CASE
           WHEN bdmng IS NULL OR enmng IS NULL OR lgort IS NULL OR xloek IS NULL OR kzear IS NULL THEN 'null_field'
           WHEN enmng = bdmng THEN 'fully_withdrawn'
           WHEN substr(lgort, 1, 1) = 'Q' THEN 'quality_stock'
           WHEN COALESCE(aufnr, '') = '' AND COALESCE(plnum, '') = '' THEN 'no_order_reference'
           WHEN xloek = 'X' THEN 'deleted'
           WHEN kzear = 'X' THEN 'final_issue'
       END AS reason
FROM resb
WHERE NOT COALESCE(enmng <> bdmng AND substr(lgort, 1, 1) <> 'Q' AND (aufnr <> '' OR plnum <> '')
                   AND xloek <> 'X' AND kzear <> 'X', FALSE)
