-- The panel in long form: a row for every return and feature.
SELECT date, ticker, 'return' AS feature, "return" AS value FROM log_returns
UNION ALL
SELECT date, ticker, metric, value FROM log_returns JOIN filled_metrics USING (date, ticker)
UNION ALL
SELECT date, ticker, feature, "return"
FROM (SELECT date, ticker, unnest((SELECT list(feature) FROM feature_list WHERE kind = 'series')) AS feature
      FROM log_returns)
LEFT JOIN series_returns USING (date, feature)
