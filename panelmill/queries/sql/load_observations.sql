SELECT metric, date, ticker, value FROM history_observations
