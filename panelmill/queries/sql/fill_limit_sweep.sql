WITH limits AS (
    SELECT metric, unnest([65, 70, 400, NULL]) AS days FROM metric_list
), filled AS (
    SELECT metric, days, date, CASE WHEN age <= coalesce(days, age) THEN age END AS age
    FROM limits LEFT JOIN carried_metrics USING (metric)
)
SELECT metric, coalesce(days::VARCHAR, 'none') AS fill_limit, count(date) AS n_rows, count(age) AS n_filled,
       avg(age) AS mean_age, max(age)::INTEGER AS max_age
FROM filled
GROUP BY metric, days
