SELECT series, count(*) AS n_rows, count(level) AS n_values, 100 * n_values / n_rows AS coverage_pct
FROM clean_market_series
GROUP BY series
