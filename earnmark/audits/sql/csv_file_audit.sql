WITH contents AS (
    SELECT file_name, ['txn_id', 'rep_id', 'product_id', 'amount', 'date', 'status'] AS expected,
           coalesce(string_split(max(line) FILTER (line_no = 1 AND line <> ''), ','), []) AS header,
           count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
           string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM txn_csv_lines GROUP BY file_name
), compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
           len(header) - len(list_intersect(header, expected)) AS extra
    FROM contents
)
SELECT file_name,
       CASE WHEN len(missing) = 6 THEN 'no_header' WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN extra > 0 THEN 'extra_columns' WHEN header <> expected THEN 'reordered'
            ELSE 'ok' END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, extra::INT AS extra_columns,
       data_lines, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM compared
