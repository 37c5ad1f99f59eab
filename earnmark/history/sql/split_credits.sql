WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS heads
    FROM (SELECT txn_id, rep_id FROM sales_transactions
          UNION SELECT txn_id, rep_id FROM txn_changes WHERE op <> 'delete')
    WHERE rep_id IS NOT NULL
), pots AS (
    SELECT txn_id, rep_id AS last_holder,
           round_even((sum(commission_amt) * 10000000)::HUGEINT / 100000, 0)::HUGEINT AS cents
    FROM merged_silver
    WHERE rep_id IS NOT NULL AND commission_amt IS NOT NULL AND txn_id IN (SELECT txn_id FROM txn_changes)
    GROUP BY 1, 2
), shares AS (
    SELECT rep_id, if(rep_id = last_holder, cents, 0) AS whole,
           cents // heads + if(rep_id = last_holder, cents % heads, 0) AS part
    FROM holders JOIN pots USING (txn_id) WHERE heads > 1
)
SELECT rep_id, count(*) AS shared_deals, sum(whole) / 100 AS unsplit_commission,
       sum(part) / 100 AS split_commission, sum(part - whole) / 100 AS difference
FROM shares GROUP BY rep_id
