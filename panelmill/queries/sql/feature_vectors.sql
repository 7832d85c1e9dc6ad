SELECT date, ticker, list(value ORDER BY position) AS features, list(observed ORDER BY position)[2:] AS masks,
       row_number() OVER (PARTITION BY ticker ORDER BY date) AS history_len
FROM scaled_features
GROUP BY date, ticker
