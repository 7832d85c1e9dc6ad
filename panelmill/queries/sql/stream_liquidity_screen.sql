SELECT ticker, traded_days, days_above, liquid FROM ticker_volumes
