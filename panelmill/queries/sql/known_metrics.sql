-- For every return and quarterly metric, the clipped figure that was known that morning, and the ordinary value.
WITH figures AS (
    SELECT DISTINCT metric, ticker, date AS report_date, epoch_us(exported_at) AS delivered, value
    FROM raw_cells JOIN metric_list USING (metric)
    WHERE kind = 'quarterly' AND date >= DATE '2005-01-03' AND isfinite(value)
), landed AS (
    SELECT f.*, day_no
    FROM figures f ASOF JOIN trading_days d ON d.date >= greatest(report_date, make_timestamp(delivered)::DATE + 1)
), slots AS (
    SELECT date, ticker, metric, value AS ordinary, day_no, first_no
    FROM log_returns JOIN filled_metrics USING (date, ticker) JOIN metric_list USING (metric)
    JOIN (SELECT *, min(day_no) OVER (PARTITION BY ticker) AS first_no FROM active_days) USING (date, ticker)
    WHERE kind = 'quarterly'
), chosen AS (
    SELECT s.*, max({'day': report_date, 'at': delivered, 'value': l.value, 'landed': l.day_no}) AS best
    FROM slots s LEFT JOIN landed l ON l.ticker = s.ticker AND l.metric = s.metric AND l.day_no <= s.day_no
    GROUP BY ALL
)
SELECT date, ticker, metric, ordinary,
       CASE WHEN best.landed >= greatest(first_no, day_no - 70) THEN least(greatest(best.value, lo), hi) END AS value
FROM chosen LEFT JOIN clipping_bounds USING (metric)
