SELECT 'return' AS feature, 0 AS position, 'return' AS kind
UNION ALL
SELECT metric, position, 'metric' FROM metric_list
UNION ALL
SELECT series || '_ret', (8 + row_number() OVER (ORDER BY series_no))::INTEGER, 'series'
FROM (SELECT DISTINCT series, series_no FROM read_series_sheets)
WHERE NOT regexp_full_match(series, 'LONGE[1-5] Index')
