SELECT rep_id,
       coalesce(sum(commission_amt) FILTER (category = 'Software'), 0)::DOUBLE AS software_commission,
       coalesce(sum(commission_amt) FILTER (category = 'Hardware'), 0)::DOUBLE AS hardware_commission,
       coalesce(sum(commission_amt) FILTER (category = 'Services'), 0)::DOUBLE AS services_commission,
       coalesce(sum(commission_amt) FILTER (
           coalesce(category, '') NOT IN ('Software', 'Hardware', 'Services')
       ), 0)::DOUBLE AS other_commission,
       sum(amount::DECIMAL(24, 2) * margin_pct)::DOUBLE
           / nullif(sum(amount) FILTER (margin_pct IS NOT NULL), 0) AS weighted_margin
FROM silver
GROUP BY rep_id
