open_lines AS (
    SELECT *
    FROM resb
    WHERE enmng <> bdmng
      AND substr(lgort, 1, 1) <> 'Q'
      AND (aufnr <> '' OR plnum <> '')
      AND xloek <> 'X'
      AND kzear <> 'X'
)
