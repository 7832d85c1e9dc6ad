SELECT date, ticker, IF(date <= DATE '2019-12-31', 'train', IF(date <= DATE '2022-12-31', 'val', 'test')) AS period,
       coalesce("return" / (SELECT nullif(stddev_samp("return"), 0) FROM log_returns
                            WHERE date <= DATE '2019-12-31'), 0)
           AS "return"
FROM log_returns
