WITH longest AS (
    SELECT ticker FROM history_lengths ORDER BY n_days DESC, ticker LIMIT 100
), yearly AS (
    SELECT ticker, year(date)::INTEGER AS year, count(*) AS n FROM log_returns JOIN longest USING (ticker) GROUP BY ALL
), grid AS (
    SELECT ticker, unnest((SELECT list(DISTINCT year) FROM yearly)) AS year FROM longest
)
SELECT ticker, year, coalesce(n, 0) AS n_days, coalesce(n, 0) / max(n) OVER (PARTITION BY ticker) AS coverage
FROM grid LEFT JOIN yearly USING (ticker, year)
