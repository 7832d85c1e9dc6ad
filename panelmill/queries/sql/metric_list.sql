SELECT *
FROM (VALUES ('roa', 1, 'quarterly'), ('roe', 2, 'quarterly'), ('margem_bruta', 3, 'quarterly'),
             ('divida_bruta_ativo', 4, 'quarterly'), ('divida_liq_pl', 5, 'quarterly'),
             ('pvpa', 6, 'daily'), ('preco_lucro', 7, 'daily'), ('volume', 8, 'daily')) AS t(metric, position, kind)
