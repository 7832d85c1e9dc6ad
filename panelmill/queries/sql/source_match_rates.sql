WITH sources AS (
    SELECT DISTINCT metric, ticker, ticker IN (SELECT ticker FROM clean_prices) AS priced
    FROM load_observations
    WHERE date >= DATE '2005-01-03'
), counted AS (
    SELECT metric, count(ticker) AS n_metric_tickers,
           (SELECT count(DISTINCT ticker) FROM clean_prices) AS n_price_tickers, count(*) FILTER (priced) AS n_matched
    FROM metric_list LEFT JOIN sources USING (metric)
    GROUP BY metric
)
SELECT *, n_metric_tickers - n_matched AS only_in_metric, n_price_tickers - n_matched AS only_in_prices,
       100 * n_matched / nullif(n_price_tickers, 0) AS match_pct
FROM counted
