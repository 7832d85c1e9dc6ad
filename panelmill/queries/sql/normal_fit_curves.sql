WITH scopes AS (
    SELECT DISTINCT scope, mean, std, IF(scope = 'all', -5 * std, lo) AS x0, IF(scope = 'all', 5 * std, hi) AS x1
    FROM plotted_returns
), points AS (
    SELECT *, unnest(range(300))::INTEGER AS point FROM scopes
)
SELECT scope, point, x0 + point * (x1 - x0) / 299 AS x,
       exp(-(((x - mean) / std) ** 2) / 2) / (std * sqrt(2 * pi())) AS density
FROM points
