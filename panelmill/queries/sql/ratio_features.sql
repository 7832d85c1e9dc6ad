WITH panel AS (
    SELECT date, ticker, feature, value FROM log_returns JOIN ratio_values USING (date, ticker)
), fitted AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS std
    FROM panel
    WHERE date <= DATE '2019-12-31'
    GROUP BY feature
    HAVING min(value) < max(value)
), scaled AS (
    SELECT *, coalesce((value - mean) / std, 0) AS z, (value IS NOT NULL OR std IS NULL)::BIGINT AS observed
    FROM panel LEFT JOIN fitted USING (feature)
)
SELECT date, ticker,
       max(z) FILTER (feature = 'fcf_divida') AS fcf_divida, max(z) FILTER (feature = 'fcf_yield') AS fcf_yield,
       max(observed) FILTER (feature = 'fcf_divida') AS fcf_divida_obs,
       max(observed) FILTER (feature = 'fcf_yield') AS fcf_yield_obs
FROM scaled
GROUP BY date, ticker
