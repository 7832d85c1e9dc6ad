WITH days AS (
    SELECT DISTINCT ticker, date
    FROM raw_cells
    WHERE metric = 'close' AND ticker <> '' AND date IS NOT NULL AND value > 0 AND isfinite(value)
), steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM days
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY ticker ORDER BY date) AS spell FROM steps
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days FROM numbered GROUP BY ticker, spell
