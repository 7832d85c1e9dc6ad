WITH steps AS (
    SELECT ticker, history_len, features[1]::FLOAT::DOUBLE AS "return", list_avg(masks) AS observed FROM feature_vectors
), paths AS (
    SELECT date, ticker, history_len, "return", observed,
           sum("return") OVER (PARTITION BY date, ticker ORDER BY history_len) AS level
    FROM (SELECT date, ticker, unnest(range(t.history_len - 255, t.history_len + 1)) AS history_len
          FROM sample_targets t WHERE t.history_len >= 256)
    JOIN steps USING (ticker, history_len)
)
SELECT date, ticker, sum("return") AS momentum, stddev_pop("return") AS volatility,
       max(greatest(peak, 0) - level) AS max_drawdown, avg(observed) AS observed_share
FROM (SELECT *, max(level) OVER (PARTITION BY date, ticker ORDER BY history_len) AS peak FROM paths)
GROUP BY date, ticker
