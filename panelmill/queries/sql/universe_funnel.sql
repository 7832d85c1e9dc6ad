SELECT 'liquidity' AS screen, count(*) AS n_before, count(*) FILTER (decision <> 'illiquid') AS n_after
FROM universe_decisions
UNION ALL
SELECT 'one_per_company', count(*) FILTER (decision <> 'illiquid'), count(*) FILTER (decision = 'kept')
FROM universe_decisions
