SELECT date, count(*) AS n_eligible, count(*) < 30 AS below_minimum, min(count(*)) OVER () AS min_eligible
FROM (SELECT date FROM log_returns QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) >= 256)
GROUP BY date
