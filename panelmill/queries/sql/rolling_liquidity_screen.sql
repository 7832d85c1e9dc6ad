WITH windows AS (
    SELECT ticker, median(value) OVER w AS middle
    FROM load_observations
    WHERE metric = 'volume' AND value <> 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)
    QUALIFY count(*) OVER w = 63
)
SELECT ticker, count(middle) AS n_windows, count(*) FILTER (middle >= 5000) AS n_above,
       n_windows > 0 AND 10 * n_above >= n_windows AS rolling_passed, liquid AS current_passed
FROM ticker_volumes LEFT JOIN windows USING (ticker)
GROUP BY ticker, liquid
