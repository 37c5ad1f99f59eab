WITH RECURSIVE ended(rep_id, outcome, end_id, depth) AS (
    SELECT rep_id, CASE WHEN manager_id IS NULL THEN 'top' ELSE 'missing_manager' END, rep_id, 0
    FROM reporting_lines
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT rep_id FROM reporting_lines)
    UNION ALL
    SELECT l.rep_id, outcome, end_id, depth + 1
    FROM ended e JOIN reporting_lines l ON l.manager_id = e.rep_id
), chains(rep_id, superior) AS (
    SELECT rep_id, manager_id FROM reporting_lines
    UNION
    SELECT c.rep_id, l.manager_id FROM chains c JOIN reporting_lines l ON l.rep_id = c.superior
)
SELECT * FROM ended
UNION ALL
SELECT rep_id, CASE WHEN bool_or(superior = rep_id) THEN 'in_loop' ELSE 'below_loop' END,
       min(superior), NULL
FROM chains
WHERE superior IN (SELECT rep_id FROM chains WHERE superior = rep_id)
GROUP BY rep_id
