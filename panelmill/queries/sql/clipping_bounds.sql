SELECT metric, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi
FROM universe_observations
WHERE date <= DATE '2019-12-31'
GROUP BY metric
