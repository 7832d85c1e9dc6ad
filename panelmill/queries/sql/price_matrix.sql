WITH closes AS (
    SELECT date, ticker, avg(value) AS mean, count(*) AS n, count(DISTINCT value) AS n_values
    FROM ingest_wide_exports
    WHERE metric = 'close'
    GROUP BY date, ticker
), grid AS (
    SELECT date, unnest((SELECT list(DISTINCT ticker) FROM closes)) AS ticker FROM (SELECT DISTINCT date FROM closes)
)
SELECT date, list(mean ORDER BY ticker) AS cells, count(*) FILTER (n > 1) AS n_repeated,
       count(*) FILTER (n_values > 1) AS n_conflicting
FROM grid LEFT JOIN closes USING (date, ticker)
GROUP BY date
