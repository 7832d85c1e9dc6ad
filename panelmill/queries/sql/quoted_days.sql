SELECT date, coalesce(bool_or(isfinite(value)), false) AS traded
FROM raw_cells
WHERE metric = 'close' AND date IS NOT NULL
GROUP BY date
