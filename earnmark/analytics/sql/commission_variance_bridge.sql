-- All money is in cents until the last step.
WITH quarters AS (
    SELECT region, date_trunc('quarter', date)::DATE AS quarter, count(*) AS deals,
           (sum(amount) * 100)::HUGEINT AS sold,
           round_even((sum(amount::DECIMAL(24, 2) * margin_pct) * 100000)::HUGEINT / 1000, 0)::HUGEINT
               AS margin,
           round_even((sum(commission_amt) * 10000000)::HUGEINT / 100000, 0)::HUGEINT AS earned
    FROM silver WHERE date IS NOT NULL AND commission_amt IS NOT NULL GROUP BY 1, 2
), steps AS (
    SELECT n.region, n.quarter, p.earned AS prior, p.earned * n.deals // p.deals AS at_volume,
           p.earned * n.sold // nullif(p.sold, 0) AS at_size,
           p.earned * n.margin // nullif(p.margin, 0) AS at_margin, n.earned
    FROM quarters n
    JOIN quarters p ON n.region IS NOT DISTINCT FROM p.region AND n.quarter = p.quarter + INTERVAL 1 YEAR
)
SELECT region, quarter, prior / 100 AS prior_commission, (at_volume - prior) / 100 AS volume_effect,
       (at_size - at_volume) / 100 AS size_effect, (at_margin - at_size) / 100 AS margin_effect,
       (earned - at_margin) / 100 AS rate_effect, earned / 100 AS commission
FROM steps
