SELECT metric, date, ticker, CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS value
FROM universe_observations LEFT JOIN clipping_bounds USING (metric)
