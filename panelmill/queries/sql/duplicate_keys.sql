WITH counted(table_name, n_rows, n_keys) AS (
    SELECT 'daily_quotes', count(*),
           count(DISTINCT (regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), quote_date))
    FROM daily_quotes
    UNION ALL
    SELECT 'quarterly_reports', count(*),
           count(DISTINCT (regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), metric, report_date))
    FROM quarterly_reports
    UNION ALL SELECT 'clean_prices', count(*), count(DISTINCT (date, ticker)) FROM clean_prices
    UNION ALL SELECT 'log_returns', count(*), count(DISTINCT (date, ticker)) FROM log_returns
    UNION ALL SELECT 'daily_metrics', count(*), count(DISTINCT (date, ticker)) FROM daily_metrics
    UNION ALL SELECT 'fcf_to_debt', count(*), count(DISTINCT (date, ticker)) FROM fcf_to_debt
    UNION ALL SELECT 'fcf_yield', count(*), count(DISTINCT (date, ticker)) FROM fcf_yield
    UNION ALL SELECT 'assemble_features', count(*), count(DISTINCT (date, ticker)) FROM assemble_features
)
SELECT table_name, n_rows, n_rows - n_keys AS n_duplicates,
       coalesce(100 * n_duplicates / nullif(n_rows, 0), 0) AS duplicate_pct
FROM counted
