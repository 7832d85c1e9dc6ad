SELECT (SELECT min(date) FROM log_returns WHERE date <= DATE '2019-12-31') AS train_start,
       DATE '2019-12-31' AS train_end,
       list(feature ORDER BY position) AS feature_order,
       list(mean ORDER BY position) AS means,
       list(std ORDER BY position) AS stds,
       max(std) FILTER (kind = 'return') AS returns_std,
       list(feature || '_obs' ORDER BY position)[2:] AS mask_order,
       ['LONGE' || i || ' Index_ret' FOR i IN range(1, 6)] AS excluded,
       (count(*) FILTER (kind = 'series'))::INTEGER AS n_indices,
       count(*)::INTEGER AS d_ts, d_ts - 1 AS d_masks, d_ts + d_masks AS d_total,
       (SELECT count(DISTINCT ticker) FROM log_returns) AS n_tickers_total,
       (SELECT count(DISTINCT ticker) FROM log_returns WHERE date <= DATE '2019-12-31') AS n_tickers_train
FROM fit_scaler
