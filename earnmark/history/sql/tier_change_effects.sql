WITH in_force AS (
    SELECT DISTINCT rep_id, effective_date, tier FROM rep_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY rep_id, effective_date)
), moves AS (
    SELECT rep_id, effective_date, known AS new_tier,
           lag(known) OVER (PARTITION BY rep_id ORDER BY effective_date) AS old_tier
    FROM in_force JOIN unnest(['Junior', 'Mid', 'Senior']) t(known) ON upper(trim(tier, ' ')) = upper(known)
    QUALIFY old_tier <> new_tier
        AND effective_date BETWEEN (SELECT min(date) FROM sales) + 90 AND (SELECT max(date) FROM sales) - 89
), compared AS (
    SELECT old_tier, new_tier, coalesce(sum(amount) FILTER (date < effective_date), 0) AS earlier,
           coalesce(sum(amount) FILTER (date >= effective_date), 0) AS later
    FROM moves m
    LEFT JOIN sales s ON s.rep_id = m.rep_id AND s.date BETWEEN effective_date - 90 AND effective_date + 89
    GROUP BY m.rep_id, effective_date, old_tier, new_tier
)
SELECT old_tier, new_tier, count(*) AS moves, count(*) FILTER (later > earlier) AS improved,
       sum(earlier)::DOUBLE AS sales_before, sum(later)::DOUBLE AS sales_after,
       CASE WHEN sum(earlier) > 0 THEN sum(later - earlier)::DOUBLE / sum(earlier)::DOUBLE END AS growth
FROM compared GROUP BY ALL
