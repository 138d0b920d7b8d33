WITH report AS (
    SELECT source, ${report_columns} FROM (${described_bookings})
), packed AS (
    SELECT source, {
        text: COLUMNS(* EXCLUDE (source))::VARCHAR,
        is_text: typeof(COLUMNS(* EXCLUDE (source))) = 'VARCHAR'
    }
    FROM report
)
SELECT source, column_name, count(*) AS total_rows,
    count(*) - count(cell.text) AS null_cells,
    count(*) FILTER (cell.is_text AND regexp_full_match(cell.text, ' *')) AS empty_cells,
    count(DISTINCT cell.text) AS distinct_values,
    (max(length(cell.text)) FILTER (cell.is_text))::INTEGER AS max_chars
FROM (UNPIVOT packed ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE cell)
GROUP BY source, column_name
