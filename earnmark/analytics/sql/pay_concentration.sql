WITH earners AS (
    SELECT region, rep_id,
           round_even((sum(commission_amt) * 10000000)::HUGEINT / 100000, 0)::HUGEINT AS cents
    FROM silver WHERE region IS NOT NULL GROUP BY 1, 2 HAVING cents > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(cents) OVER best_first AS so_far,
           count(*) OVER (PARTITION BY region) AS n, sum(cents) OVER (PARTITION BY region) AS total
    FROM earners WINDOW best_first AS (PARTITION BY region ORDER BY cents DESC, rep_id)
)
-- The Gini coefficient is twice the area between the cumulative curve and the diagonal.
SELECT region, n AS reps, total / 100 AS total_commission,
       (sum(2 * so_far - cents) - n * total) / (n * total) AS gini,
       max(so_far) FILTER (place = ceil(n / 100)) / total AS top_1_share,
       max(so_far) FILTER (place = ceil(n / 10)) / total AS top_10_share,
       min(place) FILTER (2 * so_far >= total) AS reps_for_half
FROM ranked GROUP BY region, n, total
