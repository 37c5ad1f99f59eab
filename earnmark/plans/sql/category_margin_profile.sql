SELECT category, count(*) AS products,
       round((sum(margin_pct) * 10000)::HUGEINT / count(margin_pct)) / 10000 AS avg_margin
FROM catalog
GROUP BY category
