SELECT date, ticker, feature, position, kind,
       CASE WHEN std > 0 THEN coalesce((value - IF(kind = 'return', 0, mean)) / std, 0) ELSE 0 END AS value,
       (value IS NOT NULL OR coalesce(std, 0) = 0)::BIGINT AS observed
FROM unscaled_features JOIN fit_scaler USING (feature)
