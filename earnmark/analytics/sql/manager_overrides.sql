WITH RECURSIVE chains(commission, level, manager_id, passed) AS (
    SELECT coalesce(sum(commission_amt), 0), 0, rep_id, [rep_id] FROM silver GROUP BY rep_id
    UNION ALL
    SELECT commission, level + 1, l.manager_id, list_append(passed, l.manager_id)
    FROM chains c JOIN reporting_lines l ON l.rep_id = c.manager_id
    WHERE level < 3 AND NOT list_contains(passed, l.manager_id)
)
SELECT manager_id, level, count(*) AS reps, sum(commission)::DOUBLE AS team_commission,
       (sum(commission) * [0.10, 0.05, 0.02][level])::DOUBLE AS override
FROM chains WHERE level > 0 AND manager_id IN (SELECT rep_id FROM sales_reps)
GROUP BY manager_id, level
