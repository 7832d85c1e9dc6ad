SELECT year, count(*) FILTER (year(first_date) = year) AS n_entries,
       count(*) FILTER (exited AND year(last_date) = year) AS n_exits, count(*) AS n_active
FROM (SELECT DISTINCT year(date)::INTEGER AS year FROM clean_prices)
JOIN ticker_lifecycles ON year BETWEEN year(first_date) AND year(last_date)
GROUP BY year
