SELECT date, ticker,
       max(age) FILTER (metric = 'roa') AS roa_days,
       max(age) FILTER (metric = 'roe') AS roe_days,
       max(age) FILTER (metric = 'margem_bruta') AS margem_bruta_days,
       max(age) FILTER (metric = 'divida_bruta_ativo') AS divida_bruta_ativo_days,
       max(age) FILTER (metric = 'divida_liq_pl') AS divida_liq_pl_days
FROM report_ages
GROUP BY date, ticker
