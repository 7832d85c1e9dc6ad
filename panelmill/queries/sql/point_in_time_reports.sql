WITH names AS (
    SELECT ['roa', 'roe', 'margem_bruta', 'divida_bruta_ativo', 'divida_liq_pl', 'fcf', 'divida_total'] AS metrics
), slots AS (
    SELECT date, ticker, unnest((SELECT metrics FROM names)) AS metric FROM clean_prices
), figures AS (
    SELECT DISTINCT metric, ticker, date AS report_date, epoch_us(exported_at) AS delivered, value
    FROM raw_cells
    WHERE list_contains((SELECT metrics FROM names), metric) AND date >= DATE '2005-01-03' AND isfinite(value)
), chosen AS (
    SELECT date, s.ticker, s.metric, max({'day': report_date, 'at': delivered, 'value': value}) AS best,
           max({'day': report_date, 'at': delivered, 'value': value})
               FILTER (delivered < epoch_us(date::TIMESTAMP)) AS known
    FROM slots s LEFT JOIN figures f ON f.ticker = s.ticker AND f.metric = s.metric AND report_date <= date
    GROUP BY ALL
)
SELECT date, ticker, metric, known.day AS known_report_date, known.value AS known_value,
       CASE WHEN best.day IS NULL THEN 'none' WHEN known.day IS DISTINCT FROM (best.day) THEN 'pending'
            WHEN best.value <> known.value THEN 'restated' ELSE 'final' END AS status
FROM chosen
