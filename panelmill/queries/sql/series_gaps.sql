WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY date)
                  - row_number() OVER (PARTITION BY series, level IS NULL ORDER BY date) AS run
    FROM clean_market_series
)
SELECT series, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM numbered
WHERE level IS NULL
GROUP BY series, run
