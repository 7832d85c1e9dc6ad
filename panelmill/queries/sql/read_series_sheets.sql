WITH cells AS (
    SELECT sheet_no, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS position FROM series_rows
), headers AS (
    SELECT sheet_no, position, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS series
    FROM cells
    WHERE row_no = 0 AND position > 0 AND series <> ''
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY sheet_no, position) = 1
), kept AS (
    SELECT *, (row_number() OVER (ORDER BY sheet_no, position) - 1)::INTEGER AS series_no
    FROM headers
    WHERE NOT (regexp_matches(series, '_\d+$') AND regexp_replace(series, '_\d+$', '') IN (SELECT series FROM headers))
), dated AS (
    SELECT sheet_no, min(row_no) AS row_no,
           try_cast(regexp_extract(cell, '^[\t-\r\x85\pZ]*(\d{4}-\d\d-\d\d)[\t-\r\x85\pZ]*$', 1) AS DATE) AS date
    FROM cells
    WHERE row_no >= 2 AND position = 0 AND date IS NOT NULL
    GROUP BY sheet_no, date
), levels AS (
    SELECT date, sheet_no, position,
           try_cast(regexp_extract(cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                    AS DOUBLE) AS level
    FROM dated JOIN cells USING (sheet_no, row_no)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM dated)) AS date FROM kept
)
SELECT date, series, series_no, CASE WHEN isfinite(level) THEN level END AS level
FROM grid LEFT JOIN levels USING (date, sheet_no, position)
