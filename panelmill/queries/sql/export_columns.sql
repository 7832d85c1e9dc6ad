-- The ticker columns of each file, and whether each counts.
WITH headers AS (
    SELECT file_id, position, string_split(field, '|')[-1] AS token
    FROM export_fields
    WHERE line_no = 0 AND position >= 2
), tickers AS (
    SELECT file_id, position, regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS ticker FROM headers
)
SELECT *, ticker <> '' AND position = min(position) OVER (PARTITION BY file_id, ticker) AS counts FROM tickers
