SELECT * FROM load_observations WHERE date >= DATE '2005-01-03' AND ticker IN (SELECT ticker FROM clean_prices)
