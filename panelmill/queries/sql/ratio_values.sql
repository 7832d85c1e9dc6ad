SELECT date, ticker, 'fcf_divida' AS feature, fcf_divida AS value FROM fcf_to_debt
UNION ALL
SELECT date, ticker, 'fcf_yield', y.fcf_yield FROM fcf_yield y
