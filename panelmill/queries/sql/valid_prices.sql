SELECT date, ticker, value AS close
FROM load_observations
WHERE metric = 'close' AND value > 0 AND date >= DATE '2005-01-03'
