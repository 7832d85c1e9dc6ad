WITH steps AS (
    SELECT t.*, unnest(range(256)) AS step, [0 FOR feature IN features] AS zeros
    FROM sample_targets t JOIN feature_vectors USING (date, ticker)
    WHERE date = DATE '2018-12-28'
)
SELECT t.date, t.ticker, next_date, t.history_len, valid_mask, target,
       list(coalesce(features, zeros) ORDER BY step)::FLOAT[][] AS s,
       list(coalesce(masks, zeros[2:]) ORDER BY step)::FLOAT[][] AS s_obs,
       one_hot::FLOAT[] AS s_static
FROM steps t
JOIN assemble_static USING (ticker)
LEFT JOIN feature_vectors v
    ON v.ticker = t.ticker AND v.history_len = IF(t.history_len >= 256, t.history_len - 255 + step, NULL)
GROUP BY ALL
