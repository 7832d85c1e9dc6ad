SELECT date, ticker, lag(date) OVER w AS prev_date, ln(nullif(close / lag(close) OVER w, 0)) AS "return"
FROM valid_prices
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY isfinite("return")
