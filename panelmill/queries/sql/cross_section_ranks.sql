WITH ranked AS (
    SELECT date, ticker, metric,
           (rank() OVER (PARTITION BY date, metric ORDER BY value) - 1
               + count(*) OVER (PARTITION BY date, metric, value) / 2) / count(*) OVER (PARTITION BY date, metric) AS r
    FROM log_returns JOIN filled_metrics USING (date, ticker)
    WHERE value IS NOT NULL
)
SELECT date, ticker,
       max(r) FILTER (metric = 'roa') AS roa_rank,
       max(r) FILTER (metric = 'roe') AS roe_rank,
       max(r) FILTER (metric = 'margem_bruta') AS margem_bruta_rank,
       max(r) FILTER (metric = 'divida_bruta_ativo') AS divida_bruta_ativo_rank,
       max(r) FILTER (metric = 'divida_liq_pl') AS divida_liq_pl_rank,
       max(r) FILTER (metric = 'pvpa') AS pvpa_rank,
       max(r) FILTER (metric = 'preco_lucro') AS preco_lucro_rank,
       max(r) FILTER (metric = 'volume') AS volume_rank
FROM log_returns LEFT JOIN ranked USING (date, ticker)
GROUP BY date, ticker
