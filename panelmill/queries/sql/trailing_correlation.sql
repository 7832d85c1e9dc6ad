WITH present AS (
    SELECT * FROM unscaled_features JOIN feature_list USING (feature) WHERE value IS NOT NULL
), windows AS (
    SELECT month, unnest(generate_series(month - INTERVAL 11 MONTH, month, INTERVAL 1 MONTH))::DATE AS member
    FROM (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM log_returns)
), shared AS (
    SELECT date_trunc('month', date)::DATE AS member, a.feature AS feature_a, b.feature AS feature_b,
           a.value AS x, b.value AS y
    FROM present a JOIN present b USING (date, ticker)
    WHERE a.position < b.position
)
SELECT month, feature_a, feature_b, count(*) AS n_shared,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM shared JOIN windows USING (member)
GROUP BY ALL
