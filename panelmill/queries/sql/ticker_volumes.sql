SELECT ticker, count(*) FILTER (value <> 0) AS traded_days, count(*) FILTER (value >= 1000) AS days_above,
       avg(value) FILTER (date >= DATE '2005-01-03') AS mean_volume,
       traded_days > 0 AND 10 * days_above >= 9 * traded_days AS liquid
FROM load_observations
WHERE metric = 'volume'
GROUP BY ticker
