WITH cells AS (
    SELECT file_name, is_header, unnest(fields) AS value,
           unnest(['txn_id', 'rep_id', 'product_id', 'amount', 'date', 'status']) AS column_name
    FROM split_lines WHERE has_header AND six_fields
), counts AS (
    SELECT file_name, column_name, count(value) FILTER (NOT is_header) AS value_count,
           count(*) FILTER (regexp_full_match(value, '-?[0-9]{1,18}')) AS integers,
           count(*) FILTER (regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) AS numbers,
           count(*) FILTER (length(value) = 10 AND try_cast(value AS DATE)::VARCHAR = value) AS dates
    FROM cells GROUP BY file_name, column_name
)
SELECT file_name, column_name, value_count,
       CASE value_count WHEN 0 THEN 'empty' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
                        WHEN dates THEN 'date' ELSE 'string' END AS inferred_type,
       CASE column_name WHEN 'amount' THEN value_count - numbers
                        WHEN 'date' THEN value_count - dates ELSE 0 END AS misfit_count,
       misfit_count > 0 AS drifted
FROM counts
