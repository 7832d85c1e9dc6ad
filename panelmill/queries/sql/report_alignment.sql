SELECT metric, m.date, ticker, CASE WHEN d.date >= first_date THEN d.date END AS trading_date,
       CASE WHEN trading_date IS NULL THEN 'before_listing'
            WHEN trading_date > last_date THEN 'after_listing'
            WHEN row_number() OVER (PARTITION BY metric, ticker, d.date ORDER BY m.date DESC) > 1 THEN 'superseded'
            ELSE 'used' END AS outcome
FROM clean_metrics m
JOIN metric_list USING (metric)
JOIN ticker_lifecycles USING (ticker)
ASOF LEFT JOIN trading_days d ON m.date >= d.date
WHERE kind = 'quarterly'
