SELECT date, ticker FROM active_days ANTI JOIN clean_prices USING (date, ticker)
