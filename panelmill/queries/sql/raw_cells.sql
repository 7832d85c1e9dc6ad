-- Every delivered cell, with its ticker trimmed and its number read. Keys may still be blank or null.
WITH cells AS (
    SELECT unnest(['close', 'volume', 'pvpa', 'preco_lucro', 'mktcap']) AS metric, quote_date AS date, ticker,
           unnest([close_price, volume, pvpa, preco_lucro, mktcap]) AS cell, exported_at
    FROM daily_quotes
    UNION ALL
    SELECT metric, report_date, ticker, cell_text, exported_at
    FROM quarterly_reports
    WHERE metric IN ('roa', 'roe', 'margem_bruta', 'divida_bruta_ativo', 'divida_liq_pl', 'fcf', 'divida_total')
)
SELECT metric, date, exported_at, regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS ticker,
       try_cast(regexp_extract(cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                AS DOUBLE) AS value
FROM cells
