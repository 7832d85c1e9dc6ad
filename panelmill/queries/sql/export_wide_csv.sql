WITH grid AS (
    SELECT date, unnest((SELECT list(DISTINCT ticker) FROM daily_metrics)) AS ticker FROM trading_days
), lines AS (
    SELECT date::VARCHAR AS date_text, list(roa ORDER BY ticker) AS cells, count(*) - count(roa) AS n_missing
    FROM grid LEFT JOIN daily_metrics USING (date, ticker)
    GROUP BY date
)
SELECT *, 100 * sum(n_missing) OVER () / sum(len(cells)) OVER () AS missing_pct FROM lines
