-- Every data line with its date, which is null if it has no valid one.
SELECT file_id, line_no,
       max(try_cast(regexp_extract(field, '^[\t-\r\x85\pZ]*(\d{4}-\d\d-\d\d)[\t-\r\x85\pZ]*$', 1) AS DATE))
           FILTER (position = 1) AS date
FROM export_fields
WHERE line_no > 0
GROUP BY file_id, line_no
