WITH per_rep AS (
    SELECT n.plan_name, region, rep_id, coalesce(sum(commission_amt), 0) AS standard,
           coalesce(sum(amount::DECIMAL(24, 2) * margin_pct * coalesce(rate::DECIMAL(8, 4), 0.04)), 0)
               AS proposed
    FROM silver s
    CROSS JOIN (SELECT DISTINCT plan_name FROM rate_plans) n
    LEFT JOIN rate_plans p ON p.plan_name = n.plan_name AND p.tier = s.tier
    GROUP BY ALL
)
SELECT plan_name, region, sum(standard)::DOUBLE AS standard_commission,
       sum(proposed)::DOUBLE AS plan_commission, sum(proposed - standard)::DOUBLE AS difference,
       count(rep_id) FILTER (proposed > standard) AS reps_gaining,
       count(rep_id) FILTER (proposed < standard) AS reps_losing
FROM per_rep
GROUP BY plan_name, region
