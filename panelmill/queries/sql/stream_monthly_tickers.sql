SELECT date_trunc('month', date)::DATE AS month, count(*) AS n_rows, count(*) - count(*) FILTER (priced) AS n_unpriced,
       count(DISTINCT ticker) FILTER (priced) AS n_tickers
FROM (SELECT *, value > 0 AND isfinite(value) AS priced FROM raw_cells)
WHERE metric = 'close' AND ticker <> '' AND date IS NOT NULL
GROUP BY 1
