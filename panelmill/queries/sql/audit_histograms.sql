WITH subjects(subject, bins, value) AS (
    SELECT metric, 50, least(age, 730)::DOUBLE FROM report_ages WHERE age IS NOT NULL AND value IS NOT NULL
    UNION ALL
    SELECT 'exit_close', 50, least(last_close, quantile_cont(last_close, 0.95) OVER ())
    FROM ticker_lifecycles
    WHERE exited
    UNION ALL
    SELECT 'history_days', 50, n_days FROM history_lengths
    UNION ALL
    SELECT 'sibling_correlation', 30, correlation FROM sibling_correlation WHERE correlation IS NOT NULL
), ranges AS (
    SELECT subject, bins, min(value) AS lo, max(value) AS hi FROM subjects GROUP BY subject, bins HAVING lo < hi
), counted AS (
    SELECT subject, least(floor((value - lo) * bins / (hi - lo)), bins - 1)::INTEGER AS bin, count(*) AS n
    FROM subjects JOIN ranges USING (subject, bins)
    GROUP BY ALL
)
SELECT subject, bin, lo + (hi - lo) / bins * bin AS bin_start, lo + (hi - lo) / bins * (bin + 1) AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM ranges) LEFT JOIN counted USING (subject, bin)
