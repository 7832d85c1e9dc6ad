WITH counted AS (
    SELECT ticker, 1 AS n FROM log_returns
    UNION ALL
    SELECT ticker, CASE action WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END FROM refresh_returns
), matrix AS (
    SELECT ticker, sum(n)::BIGINT AS n FROM counted GROUP BY ticker HAVING sum(n) > 0
)
SELECT ticker, CASE WHEN n IS NULL THEN 'only_x_static' WHEN subsetor IS NULL THEN 'only_x_ts' ELSE 'both' END AS status,
       coalesce(n, 0) AS n_rows, subsetor
FROM matrix FULL JOIN assemble_static USING (ticker)
