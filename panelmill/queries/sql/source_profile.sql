SELECT metric, IF(date <= DATE '2019-12-31', 'train', IF(date <= DATE '2022-12-31', 'val', 'test')) AS period,
       count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date
FROM load_observations
GROUP BY ALL
