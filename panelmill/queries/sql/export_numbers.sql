WITH cells AS (
    SELECT file_id, line_no, metric, exported_at, date, ticker,
           try_cast(regexp_extract(field, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                    AS DOUBLE) AS value
    FROM export_fields
    JOIN export_columns USING (file_id, position)
    JOIN export_dates USING (file_id, line_no)
    JOIN export_files USING (file_id)
    WHERE counts AND date IS NOT NULL
)
SELECT * FROM cells WHERE isfinite(value)
