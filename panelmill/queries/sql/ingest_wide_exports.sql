SELECT file_id, metric, date, ticker, value FROM export_numbers
