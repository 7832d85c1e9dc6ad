SELECT metric, lo AS lower_bound, hi AS upper_bound
FROM (SELECT metric FROM metric_list UNION ALL SELECT unnest(['fcf', 'divida_total', 'mktcap']))
LEFT JOIN clipping_bounds USING (metric)
