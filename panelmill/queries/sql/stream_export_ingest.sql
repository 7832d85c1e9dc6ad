SELECT metric, date, ticker, value, file_id
FROM export_numbers
QUALIFY row_number() OVER (PARTITION BY metric, date, ticker ORDER BY exported_at DESC, value DESC, file_id DESC) = 1
