WITH tickers AS (
    SELECT ticker, coalesce(nullif(regexp_extract(ticker, '^[A-Z]+'), ''), ticker) AS base,
           regexp_extract(ticker, '[0-9]+$') AS suffix, coalesce(v.traded_days, 0) AS traded_days,
           coalesce(days_above / nullif(v.traded_days, 0), 0) AS liquid_share,
           coalesce(v.mean_volume, 0) AS mean_volume, first_date, coalesce(v.liquid, false) AS liquid
    FROM (SELECT ticker, min(date) AS first_date FROM valid_prices GROUP BY ticker)
    LEFT JOIN ticker_volumes v USING (ticker)
), kept AS (
    SELECT base, ticker AS kept_ticker
    FROM tickers
    WHERE liquid
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY mean_volume DESC, first_date, ticker) = 1
)
SELECT ticker, base, suffix, traded_days, liquid_share, mean_volume, first_date,
       CASE WHEN NOT liquid THEN 'illiquid' WHEN ticker = kept_ticker THEN 'kept' ELSE 'secondary' END AS decision,
       kept_ticker
FROM tickers LEFT JOIN kept USING (base)
