WITH shown AS (
    SELECT *, count(*) OVER () AS n_samples, count(*) FILTER (valid_mask) OVER () AS n_valid
    FROM day_sample
    ORDER BY ticker
    LIMIT 10
)
SELECT ticker, unnest([251, 252, 253, 254, 255]) AS step, unnest(s[252:]) AS features,
       history_len, valid_mask, target, s_static, n_samples, n_valid
FROM shown
