WITH prices AS (
    SELECT date, ticker, value AS close FROM merge_exports
    WHERE metric = 'close' AND value > 0 AND date >= DATE '2005-01-03'
), liquid AS (
    SELECT ticker, coalesce(avg(value) FILTER (date >= DATE '2005-01-03'), 0) AS mean_volume,
           coalesce(nullif(regexp_extract(ticker, '^[A-Z]+'), ''), ticker) AS base
    FROM merge_exports
    WHERE metric = 'volume'
    GROUP BY ticker
    HAVING 10 * count(*) FILTER (value >= 1000) >= 9 * nullif(count(*) FILTER (value <> 0), 0)
), kept AS (
    SELECT ticker
    FROM liquid JOIN (SELECT ticker, min(date) AS first_date FROM prices GROUP BY ticker) USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY mean_volume DESC, first_date, ticker) = 1
), rebuilt AS (
    SELECT date, ticker, ln(nullif(close / lag(close) OVER (PARTITION BY ticker ORDER BY date), 0)) AS new_return
    FROM prices JOIN kept USING (ticker)
    QUALIFY isfinite(new_return)
)
SELECT date, ticker,
       CASE WHEN "return" IS NULL THEN 'insert' WHEN new_return IS NULL THEN 'delete' ELSE 'update' END AS action,
       "return" AS old_return, new_return
FROM log_returns FULL JOIN rebuilt USING (date, ticker)
WHERE coalesce(abs(new_return - "return") > 1e-12, true)
