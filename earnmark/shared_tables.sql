-- Terms that the SQL definitions of the queries have in common.
WITH reps AS (
    SELECT *, CASE tier WHEN 'Senior' THEN 0.08 WHEN 'Mid' THEN 0.06 ELSE 0.04 END AS rate
    FROM sales_reps
), catalog AS (
    SELECT product_id, name, category, margin_pct::DECIMAL(6, 3) AS margin_pct FROM products
), sales AS (
    SELECT txn_id, rep_id, product_id, amount::DECIMAL(24, 2) AS amount, date, status
    FROM sales_transactions WHERE status = 'closed'
), silver AS (
    SELECT t.product_id, t.rep_id, t.txn_id, t.amount::DECIMAL(18, 2) AS amount, t.date, t.status,
           r.name, r.region, r.tier, r.quota, p.name AS product_name, p.category, p.margin_pct,
           coalesce(r.rate, 0.04) AS commission_rate,
           t.amount::DECIMAL(24, 2) * p.margin_pct * coalesce(r.rate, 0.04) AS commission_amt
    FROM sales_transactions t
    LEFT JOIN reps r ON t.rep_id = r.rep_id
    LEFT JOIN catalog p ON t.product_id = p.product_id
    WHERE t.status = 'closed'
), gold AS (
    SELECT rep_id, name, region, tier, quota, sum(amount) AS total_sales,
           sum(commission_amt) AS total_commission, count(txn_id) AS num_transactions,
           sum(margin_pct) AS margin_sum, count(margin_pct) AS margin_rows
    FROM silver GROUP BY ALL
), report AS (
    -- A quotient of two whole numbers is a tie only if it is exactly one, so these round exactly.
    SELECT rep_id, name, region, tier, quota, total_sales, num_transactions,
           round_even((total_commission * 10000000)::HUGEINT / 100000, 0) AS commission_cents,
           round_even((margin_sum * 10000)::HUGEINT / margin_rows, 0) AS margin_points,
           round_even((total_sales * 1000)::HUGEINT / nullif(quota, 0), 0) AS attainment_tenths
    FROM gold
), checked AS (
    -- One entry per standard check: true if the row fails it, null if the check skips the row.
    SELECT *, [
        rep_id IS NULL,
        product_id IS NULL,
        amount IS NULL,
        commission_amt IS NULL,
        commission_rate NOT BETWEEN 0.04 AND 0.08,
        amount NOT BETWEEN 0 AND 100000,
        tier NOT IN ('Junior', 'Mid', 'Senior'),
        CASE WHEN amount IS NOT NULL OR commission_amt IS NOT NULL
             THEN coalesce(amount <= commission_amt, true) END,
        CASE WHEN txn_id IS NOT NULL THEN count(*) OVER (PARTITION BY txn_id) > 1 END,
        commission_amt NOT BETWEEN 0 AND 10000
    ] AS fails
    FROM silver
), feed AS (
    SELECT DISTINCT * FROM txn_changes
), newest_changes AS (
    SELECT * FROM feed QUALIFY change_id = max(change_id) OVER (PARTITION BY txn_id)
), merged AS (
    SELECT t.*, NULL::BIGINT AS change_id FROM sales_transactions t
    WHERE NOT EXISTS (SELECT 1 FROM txn_changes c WHERE c.txn_id = t.txn_id)
    UNION ALL
    SELECT txn_id, rep_id, product_id, amount, date, status, change_id
    FROM newest_changes WHERE op <> 'delete'
), merged_silver AS (
    SELECT t.product_id, t.rep_id, t.txn_id, t.amount::DECIMAL(18, 2) AS amount, t.date, t.status,
           r.name, r.region, r.tier, r.quota, p.name AS product_name, p.category, p.margin_pct,
           coalesce(r.rate, 0.04) AS commission_rate,
           t.amount::DECIMAL(24, 2) * p.margin_pct * coalesce(r.rate, 0.04) AS commission_amt
    FROM merged t
    LEFT JOIN reps r ON t.rep_id = r.rep_id
    LEFT JOIN catalog p ON t.product_id = p.product_id
    WHERE t.status = 'closed'
), matched_lines AS (
    SELECT *,
           line_no = 1 AND line = 'txn_id,rep_id,product_id,amount,date,status' AS is_header,
           regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){5}') AS six_fields,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM txn_csv_lines
), split_lines AS (
    SELECT file_name, line_no, line, is_header, six_fields,
           bool_or(is_header) OVER (PARTITION BY file_name) AS has_header,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN raw] AS fields
    FROM matched_lines
), judged_lines AS (
    SELECT *, CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN NOT six_fields THEN 'bad_shape'
        WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'bad_amount'
        WHEN fields[5] IS DISTINCT FROM try_cast(fields[5] AS DATE)::VARCHAR
          OR length(fields[5]) <> 10 THEN 'bad_date'
        ELSE 'ok' END AS verdict
    FROM split_lines WHERE line <> '' AND NOT is_header
), records AS (
    SELECT file_name, line_no, fields[1] AS txn_id, fields[2] AS rep_id, fields[3] AS product_id,
           try_cast(fields[4] AS DECIMAL(12, 2))::DOUBLE AS amount,
           try_cast(fields[5] AS DATE) AS date, fields[6] AS status
    FROM judged_lines WHERE verdict = 'ok'
), export_silver AS (
    SELECT t.product_id, t.rep_id, t.txn_id, t.amount::DECIMAL(18, 2) AS amount, t.date, t.status,
           r.name, r.region, r.tier, r.quota, p.name AS product_name, p.category, p.margin_pct,
           coalesce(r.rate, 0.04) AS commission_rate,
           t.amount::DECIMAL(24, 2) * p.margin_pct * coalesce(r.rate, 0.04) AS commission_amt
    FROM records t
    LEFT JOIN reps r ON t.rep_id = r.rep_id
    LEFT JOIN catalog p ON t.product_id = p.product_id
    WHERE t.status = 'closed'
)
