WITH ends AS (
    SELECT DISTINCT make_date(year(date), 12, 31) AS train_end FROM log_returns
), bounds AS (
    SELECT train_end, metric AS feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi
    FROM universe_observations JOIN ends ON date <= train_end
    GROUP BY ALL
), landed AS (
    SELECT metric AS feature, ticker, d.date, arg_max(value, o.date) AS value
    FROM universe_observations o ASOF JOIN trading_days d ON o.date >= d.date
    GROUP BY ALL
), unclipped AS (
    SELECT u.date, u.feature, coalesce(l.value, u.value) AS value
    FROM unscaled_features u
    ASOF LEFT JOIN landed l ON u.feature = l.feature AND u.ticker = l.ticker AND u.date >= l.date
    WHERE u.value IS NOT NULL
), clipped AS (
    SELECT train_end, feature, least(greatest(value, lo), hi) AS value
    FROM unclipped JOIN ends ON date <= train_end LEFT JOIN bounds USING (train_end, feature)
), fitted AS (
    SELECT train_end, feature, count(*) AS n, avg(value) AS mean,
           stddev_samp(value) * (min(value) < max(value))::INTEGER AS std
    FROM clipped GROUP BY ALL
)
SELECT train_end, feature, lo AS lower_bound, hi AS upper_bound, coalesce(n, 0) AS n, mean, std
FROM (SELECT train_end, feature FROM feature_list, ends)
LEFT JOIN bounds USING (train_end, feature) LEFT JOIN fitted USING (train_end, feature)
