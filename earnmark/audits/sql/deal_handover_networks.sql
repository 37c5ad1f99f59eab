WITH RECURSIVE holders AS (
    SELECT txn_id, NULL::BIGINT AS change_id, min(rep_id) AS rep_id FROM sales_transactions GROUP BY txn_id
    UNION ALL
    SELECT txn_id, change_id, rep_id FROM feed WHERE op <> 'delete' AND rep_id IS NOT NULL
), passed AS (
    SELECT giver, taker, count(*) AS deals
    FROM (SELECT lag(rep_id) OVER (PARTITION BY txn_id ORDER BY change_id NULLS FIRST) AS giver,
                 rep_id AS taker FROM holders)
    WHERE giver <> taker GROUP BY ALL
), links AS MATERIALIZED (
    SELECT coalesce(a.giver, b.taker) AS rep_id, coalesce(a.taker, b.giver) AS partner,
           a.deals AS given, b.deals AS taken
    FROM passed a FULL JOIN passed b ON a.giver = b.taker AND a.taker = b.giver
), reached(start, rep_id) AS (
    SELECT rep_id, rep_id FROM links GROUP BY rep_id HAVING rep_id < min(partner)
    UNION
    SELECT start, partner FROM reached JOIN links USING (rep_id) WHERE partner > start
), networks AS (
    SELECT rep_id, min(start) AS network FROM reached GROUP BY rep_id
)
SELECT rep_id, network, count(*) OVER (PARTITION BY network) AS network_size, count(*) AS partners,
       count(given + taken) AS mutual_partners, coalesce(sum(given), 0)::BIGINT AS deals_given,
       coalesce(sum(taken), 0)::BIGINT AS deals_taken
FROM networks JOIN links USING (rep_id) GROUP BY rep_id, network
