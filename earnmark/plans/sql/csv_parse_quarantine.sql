SELECT file_name, line_no, verdict, txn_id, rep_id, product_id, amount, date, status
FROM judged_lines LEFT JOIN records USING (file_name, line_no)
