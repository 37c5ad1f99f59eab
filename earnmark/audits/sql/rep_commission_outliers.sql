WITH scored AS (
    SELECT *, (total_commission - avg(total_commission) OVER ())
              / nullif(stddev_samp(total_commission) OVER (), 0) AS z_score
    FROM gold
)
SELECT rep_id, name, region, tier, quota, total_commission::DOUBLE AS total_commission, z_score,
       coalesce(abs(z_score) > 2, false) AS is_outlier
FROM scored
