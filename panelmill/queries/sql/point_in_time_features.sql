WITH scales AS (
    SELECT metric, avg(value) AS mean, stddev_samp(value) * (min(value) < max(value))::INTEGER AS std
    FROM known_metrics WHERE date <= DATE '2019-12-31' GROUP BY metric
), known AS (
    SELECT date, ticker, count_if(value IS DISTINCT FROM ordinary)::INTEGER AS n_changed,
           list(IF(std > 0, coalesce((value - mean) / std, 0), 0) ORDER BY position) AS z,
           list((value IS NOT NULL OR coalesce(std, 0) = 0)::BIGINT ORDER BY position) AS seen
    FROM known_metrics JOIN metric_list USING (metric) LEFT JOIN scales USING (metric)
    GROUP BY date, ticker
)
SELECT a.* REPLACE (z[1] AS roa, z[2] AS roe, z[3] AS margem_bruta, z[4] AS divida_bruta_ativo, z[5] AS divida_liq_pl,
                    seen[1] AS roa_obs, seen[2] AS roe_obs, seen[3] AS margem_bruta_obs,
                    seen[4] AS divida_bruta_ativo_obs, seen[5] AS divida_liq_pl_obs), n_changed
FROM assemble_features a JOIN known USING (date, ticker)
