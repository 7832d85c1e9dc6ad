WITH flows AS (
    SELECT * FROM clipped_observations SEMI JOIN clean_prices USING (date, ticker) WHERE metric = 'fcf'
), ratios AS (
    SELECT p.date, p.ticker, CASE WHEN m.value > 0 THEN f.value / m.value END AS ratio
    FROM clean_prices p
    ASOF LEFT JOIN flows f ON p.ticker = f.ticker AND p.date >= f.date
    LEFT JOIN clipped_observations m ON m.metric = 'mktcap' AND p.ticker = m.ticker AND p.date = m.date
), bounded AS (
    SELECT *, (SELECT quantile_cont(ratio, [0.01, 0.99]) FROM ratios WHERE date <= DATE '2019-12-31') AS b FROM ratios
)
SELECT date, ticker, CASE WHEN ratio < b[1] THEN b[1] WHEN ratio > b[2] THEN b[2] ELSE ratio END AS fcf_yield
FROM bounded
