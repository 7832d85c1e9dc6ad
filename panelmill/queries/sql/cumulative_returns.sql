SELECT *, product(1 + simple_return) OVER (PARTITION BY ticker ORDER BY date) AS cumulative
FROM (SELECT date, ticker, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS simple_return
      FROM clean_prices)
