SELECT f.date, f.ticker, f.metric, f.value, (f.date - r.date)::INTEGER AS age
FROM filled_metrics f
ASOF LEFT JOIN clean_metrics r ON f.metric = r.metric AND f.ticker = r.ticker AND f.date >= r.date
WHERE f.metric IN (SELECT metric FROM metric_list WHERE kind = 'quarterly')
