WITH runs AS (
    SELECT 1 AS run, * FROM silver UNION ALL SELECT 2, * FROM merged_silver
), exported AS (
    SELECT run, unnest(['commissions_json', 'commissions_table']) AS export, sum(amount) AS sales
    FROM runs GROUP BY run, rep_id, name, region, tier, quota
    UNION ALL
    SELECT run, 'region_table', sum(amount) FROM runs WHERE region IS NOT NULL GROUP BY run, region
    UNION ALL
    SELECT unnest([1, 2]), 'categories_json', 0 FROM products GROUP BY category
    UNION ALL
    SELECT run, 'top_reps_json', sum(amount) FROM runs s JOIN sales_reps r ON s.rep_id = r.rep_id
    GROUP BY run, r.name, r.region, r.tier, r.quota
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(amount) DESC NULLS LAST) <= 10
)
SELECT r.run, e.export, count(x.run) AS records, coalesce(sum(x.sales), 0)::DOUBLE AS total_sales
FROM (VALUES (1), (2)) r(run)
CROSS JOIN unnest(['commissions_json', 'commissions_table', 'region_table', 'categories_json', 'top_reps_json']) e(export)
LEFT JOIN exported x ON x.run = r.run AND x.export = e.export
GROUP BY r.run, e.export
