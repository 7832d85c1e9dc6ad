-- The returns of each histogram scope, clipped, beside the moments of the scope's unclipped returns.
WITH scoped AS (
    SELECT 'all' AS scope, 200 AS bins, "return" AS r FROM log_returns
    UNION ALL
    SELECT date::VARCHAR, 40, "return" FROM log_returns SEMI JOIN cross_section_moments USING (date)
), moments AS (
    SELECT scope, avg(r) AS mean, stddev_samp(r) AS std FROM scoped GROUP BY scope
), clipped AS (
    SELECT *, least(greatest(r, -5 * std), 5 * std) AS value FROM scoped JOIN moments USING (scope)
)
SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi, count(*) OVER w AS size
FROM clipped
WINDOW w AS (PARTITION BY scope)
QUALIFY lo < hi
