SELECT feature, position, kind, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) * (min(value) < max(value))::INTEGER AS std
FROM feature_list LEFT JOIN (SELECT * FROM unscaled_features WHERE date <= DATE '2019-12-31') USING (feature)
GROUP BY feature, position, kind
