WITH classes AS (
    SELECT base, ticker, date, "return" AS r
    FROM unscreened_returns JOIN universe_decisions USING (ticker)
    WHERE date <= DATE '2019-12-31'
), pairs AS (
    SELECT base, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_shared,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM classes a JOIN classes b USING (base, date)
    WHERE a.ticker < b.ticker
    GROUP BY base, a.ticker, b.ticker
    HAVING count(*) > 50
)
SELECT *, median(correlation) OVER () AS median_correlation FROM pairs
