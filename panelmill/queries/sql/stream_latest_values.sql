SELECT ticker, metric, max(date) AS date, arg_max(value, date) AS value FROM load_observations GROUP BY ticker, metric
