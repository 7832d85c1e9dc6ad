-- For every active day and metric, the latest value that landed within the ticker's span, and its age.
WITH snapped AS (
    SELECT metric, ticker, day_no, arg_max(value, m.date) AS value
    FROM clean_metrics m ASOF JOIN trading_days d ON m.date >= d.date
    GROUP BY metric, ticker, day_no
), landed AS (
    SELECT * FROM snapped SEMI JOIN active_days USING (ticker, day_no)
), slots AS (
    SELECT *, unnest((SELECT list(metric) FROM metric_list)) AS metric FROM active_days
)
SELECT s.date, s.ticker, s.metric, l.value, s.day_no - l.day_no AS age
FROM slots s ASOF LEFT JOIN landed l ON s.metric = l.metric AND s.ticker = l.ticker AND s.day_no >= l.day_no
