SELECT feature, count(*) AS n_rows, sum(observed)::BIGINT AS n_observed, 100 * avg(observed) AS observed_pct,
       n_rows - n_observed AS n_zero_filled
FROM scaled_features
WHERE kind <> 'return'
GROUP BY feature
