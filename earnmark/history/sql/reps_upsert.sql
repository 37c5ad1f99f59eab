WITH in_force AS (
    SELECT * FROM rep_revisions WHERE effective_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY effective_date DESC, revision_id DESC) = 1
)
SELECT c.rep_id, c.name, c.region, c.tier, c.quota,
       CASE WHEN count(r.rep_id) = 0 THEN 'inserted'
            WHEN count(*) = 1 AND bool_and((r.name, r.region, r.tier, r.quota)
                 IS NOT DISTINCT FROM (c.name, c.region, c.tier, c.quota)) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM in_force c LEFT JOIN sales_reps r ON r.rep_id = c.rep_id
GROUP BY c.rep_id, c.name, c.region, c.tier, c.quota
UNION ALL
SELECT *, 'kept' FROM sales_reps WHERE rep_id NOT IN (SELECT rep_id FROM in_force)
