WITH header AS (
    SELECT file_id, count(*) FILTER (counts) AS n_tickers, count(*) FILTER (NOT counts) AS n_ignored
    FROM export_columns GROUP BY file_id
), body AS (
    SELECT file_id, count(*) AS n_lines, count(date) AS n_dated FROM export_dates GROUP BY file_id
), found AS (
    SELECT file_id, count(*) AS n_values, count(DISTINCT line_no) AS n_used,
           min(date) AS first_date, max(date) AS last_date
    FROM export_numbers GROUP BY file_id
)
SELECT file_id, metric, coalesce(n_tickers, 0) AS n_tickers, coalesce(n_ignored, 0) AS n_ignored_columns,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_lines - n_dated, 0) AS n_rejected,
       coalesce(n_dated, 0) - coalesce(n_used, 0) AS n_empty, coalesce(n_values, 0) AS n_values, first_date, last_date
FROM export_files LEFT JOIN header USING (file_id) LEFT JOIN body USING (file_id) LEFT JOIN found USING (file_id)
