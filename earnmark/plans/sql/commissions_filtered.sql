SELECT rep_id, name, region, tier, quota, total_sales::DOUBLE AS total_sales,
       commission_cents / 100 AS total_commission, num_transactions,
       margin_points / 10000 AS avg_margin, attainment_tenths / 10 AS quota_attainment
FROM report
WHERE region IN ('NORTE', 'SUR') AND tier IN ('Mid', 'Senior')
