SELECT count(commission_amt) AS value_count, count(*) - count(commission_amt) AS missing_count,
       avg(commission_amt) AS mean_commission, stddev_samp(commission_amt) AS stdev_commission,
       coalesce(stddev_samp(commission_amt) BETWEEN 0 AND 5000, true) AS success
FROM silver
