WITH present AS (
    SELECT *, IF(date <= DATE '2019-12-31', 'train', IF(date <= DATE '2022-12-31', 'val', 'test')) AS period
    FROM unscaled_features WHERE value IS NOT NULL
), shared AS (
    SELECT a.period, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM present a JOIN present b USING (date, ticker)
    GROUP BY ALL
)
SELECT period, feature_a, feature_b, coalesce(n, 0) AS n_shared, r AS correlation
FROM (SELECT unnest(['train', 'val', 'test']) AS period, a.feature AS feature_a, b.feature AS feature_b
      FROM feature_list a, feature_list b)
LEFT JOIN shared USING (period, feature_a, feature_b)
