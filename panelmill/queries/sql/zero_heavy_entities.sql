SELECT ticker, count(DISTINCT date) AS n_rows, count(*) FILTER (value = 0) / count(*) AS zero_share,
       count(*) OVER () AS n_flagged
FROM scaled_features
WHERE kind = 'metric'
GROUP BY ticker
HAVING zero_share > 0.8
ORDER BY zero_share DESC, ticker
LIMIT 20
