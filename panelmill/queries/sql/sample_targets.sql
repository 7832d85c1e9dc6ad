WITH days AS (
    SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM log_returns)
), histories AS (
    SELECT date, ticker, row_number() OVER (PARTITION BY ticker ORDER BY date) AS history_len FROM log_returns
)
SELECT h.date, h.ticker, next_date, history_len, history_len >= 256 AND later.close IS NOT NULL AS valid_mask,
       coalesce(CASE WHEN valid_mask THEN ln(later.close) - ln(today.close) END
                    / (SELECT nullif(std, 0) FROM fit_scaler WHERE kind = 'return'), 0) AS target
FROM histories h
JOIN days USING (date)
JOIN clean_prices today USING (date, ticker)
LEFT JOIN clean_prices later ON later.ticker = h.ticker AND later.date = next_date
WHERE next_date IS NOT NULL
