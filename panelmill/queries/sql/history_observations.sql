SELECT metric, date, ticker, value, exported_at
FROM raw_cells
WHERE ticker <> '' AND date IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY metric, date, ticker ORDER BY exported_at DESC, value DESC) = 1
