WITH earlier AS (
    SELECT rep_id, coalesce(sum(amount), 0) AS sold, coalesce(sum(commission_amt), 0) AS earned
    FROM silver GROUP BY rep_id
), later AS (
    SELECT rep_id, coalesce(sum(amount), 0) AS sold, coalesce(sum(commission_amt), 0) AS earned
    FROM merged_silver GROUP BY rep_id
)
SELECT coalesce(a.rep_id, b.rep_id) AS rep_id,
       CASE WHEN a.sold IS NULL THEN 'added' WHEN b.sold IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       a.sold::DOUBLE AS old_sales, b.sold::DOUBLE AS new_sales,
       a.earned::DOUBLE AS old_commission, b.earned::DOUBLE AS new_commission
FROM earlier a FULL JOIN later b ON a.rep_id IS NOT DISTINCT FROM b.rep_id
WHERE a.sold IS DISTINCT FROM b.sold OR a.earned IS DISTINCT FROM b.earned
