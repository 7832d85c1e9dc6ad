SELECT date, count(close) AS n_priced, count(*) AS n_active
FROM active_days LEFT JOIN clean_prices USING (date, ticker)
GROUP BY date
