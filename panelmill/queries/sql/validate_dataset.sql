WITH counts(check_name, subject, observed) AS (
    SELECT 'finite', 'x_ts', count(*) FILTER (value IS NULL OR NOT isfinite(value)) FROM scaled_features
    UNION ALL
    SELECT 'finite', 'x_static', count(*) FILTER (value IS NULL OR NOT isfinite(value))
    FROM (SELECT unnest(one_hot) AS value FROM assemble_static)
    UNION ALL
    SELECT 'finite', 'prices', count(*) FILTER (close IS NULL OR NOT isfinite(close)) FROM clean_prices
    UNION ALL
    SELECT 'tickers', 'x_ts', count(DISTINCT ticker) FROM scaled_features ANTI JOIN assemble_static USING (ticker)
    UNION ALL
    SELECT 'dates', 'x_ts', count(DISTINCT date) FROM scaled_features ANTI JOIN trading_days USING (date)
    UNION ALL
    SELECT 'history', 'x_ts', count(*) FILTER (below_minimum) FROM eligible_per_date
), moments AS (
    SELECT f.feature, f.kind, avg(value) AS mean, stddev_samp(value) AS std
    FROM feature_list f LEFT JOIN scaled_features s ON f.feature = s.feature AND date <= DATE '2019-12-31'
    GROUP BY f.feature, f.kind
)
SELECT check_name, subject, observed::DOUBLE AS observed, IF(check_name = 'history', 'warning', 'error') AS severity,
       observed = 0 AS passed
FROM counts
UNION ALL
SELECT 'width', 'x_ts', count(*), 'error', true FROM feature_list
UNION ALL
SELECT 'width', 'x_static', count(DISTINCT subsetor), 'error', true FROM assemble_static
UNION ALL
SELECT 'mean', feature, mean, 'error', coalesce(abs(mean) <= 0.1, true) FROM moments WHERE kind = 'metric'
UNION ALL
SELECT 'std', feature, std, 'error', coalesce(abs(std - 1) <= IF(kind = 'return', 0.05, 0.15), true)
FROM moments
WHERE kind <> 'series'
