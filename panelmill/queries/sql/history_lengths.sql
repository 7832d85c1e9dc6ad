SELECT ticker, count(*) AS n_days FROM log_returns GROUP BY ticker
