SELECT date, ticker, day_no
FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM clean_prices GROUP BY ticker)
JOIN trading_days ON date BETWEEN first_date AND last_date
