WITH people AS (
    SELECT DISTINCT *, (SELECT coalesce(sum(amount), 0) FROM sales s WHERE s.rep_id = r.rep_id) AS sold
    FROM sales_reps r
)
SELECT rep_id, name, region, tier, quota, sold::DOUBLE AS own_sales, count(*) OVER alike AS ids,
       min(rep_id) OVER alike AS first_id, (sum(sold) OVER alike)::DOUBLE AS combined_sales
FROM people
WINDOW alike AS (PARTITION BY name, region, tier, quota)
QUALIFY ids > 1
