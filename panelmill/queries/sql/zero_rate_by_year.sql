SELECT year(date)::INTEGER AS year, feature AS metric, count(*) AS n_rows, avg((value = 0)::INTEGER) AS zero_share
FROM scaled_features
WHERE feature IN (SELECT metric FROM metric_list WHERE kind = 'quarterly')
GROUP BY ALL
