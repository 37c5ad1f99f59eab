WITH running AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (
        PARTITION BY rep_id, name, region, tier, quota
        ORDER BY date, txn_id, amount, margin_pct ROWS UNBOUNDED PRECEDING
    ) AS so_far
    FROM silver
), excesses AS (
    SELECT *, CASE WHEN quota > 0
        THEN greatest(so_far - quota, 0) - greatest(so_far - coalesce(amount, 0) - quota, 0)
        ELSE 0 END AS gain
    FROM running
), totals AS (
    SELECT rep_id, name, region, tier, quota, sum(gain) AS excess,
           coalesce(sum(commission_amt), 0) AS base,
           sum(gain * coalesce(margin_pct, 0) * commission_rate * 0.5) AS extra
    FROM excesses GROUP BY ALL
)
SELECT rep_id, name, region, tier, quota, excess::DOUBLE AS sales_over_quota,
       base::DOUBLE AS base_commission, extra::DOUBLE AS extra_commission,
       (base + extra)::DOUBLE AS total_commission
FROM totals
