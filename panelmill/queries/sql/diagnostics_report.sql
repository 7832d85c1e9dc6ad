SELECT 'tickers_min' AS finding, min(n_tickers)::DOUBLE AS value FROM entities_per_month
UNION ALL SELECT 'tickers_max', max(n_tickers) FROM entities_per_month
UNION ALL SELECT 'tickers_median', median(n_tickers) FROM entities_per_month
UNION ALL SELECT 'cross_sections', count(*) FROM cross_section_moments
UNION ALL SELECT 'liquidity_pass', count(*) FROM liquidity_audit WHERE passed
UNION ALL SELECT 'liquidity_fail', count(*) FROM liquidity_audit WHERE NOT passed
UNION ALL SELECT 'series_flagged', count(*) FROM missing_rates WHERE flagged
UNION ALL SELECT 'series_flagged_in_window', count(*) FROM missing_rates_in_window WHERE flagged
UNION ALL SELECT 'raw_dates', count(*) FROM quoted_days
UNION ALL SELECT 'empty_dates', count(*) FROM quoted_days WHERE NOT traded
UNION ALL SELECT 'tables_with_weekends', count(*) FROM weekend_dates WHERE n_weekend > 0
