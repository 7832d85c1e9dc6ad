-- Every field of every CSV line that is not blank. Lines and positions count from 0.
WITH files AS (
    SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)) || chr(10), '((?:"[^"]*"|[^"\n])*)\n', 1) AS lines
    FROM export_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM files
), split AS (
    SELECT file_id, line_no, regexp_extract_all(rtrim(line, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM lines
    WHERE regexp_matches(line, '[^\t-\r\x85\pZ]')
), fields AS (
    SELECT file_id, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS position FROM split
)
SELECT file_id, line_no, position,
       CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field
FROM fields
