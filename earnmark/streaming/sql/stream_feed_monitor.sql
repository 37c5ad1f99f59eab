SELECT received_at::DATE AS received_on, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late,
       count(DISTINCT change_id) FILTER (
           op <> 'delete' AND (rep_id IS NULL OR product_id IS NULL OR amount IS NULL)
       ) AS incomplete,
       count(DISTINCT change_id) FILTER (
           op <> 'delete' AND rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM sales_reps)
       ) AS unknown_rep,
       count(DISTINCT change_id) FILTER (
           op <> 'delete' AND product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
       ) AS unknown_product,
       count(DISTINCT change_id) FILTER (op <> 'delete' AND (amount < 0 OR amount > 100000)) AS out_of_range
FROM txn_changes
GROUP BY received_at::DATE
