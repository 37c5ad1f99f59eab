WITH RECURSIVE teams(leader, member) AS (
    SELECT rep_id, rep_id FROM reporting_lines
    UNION
    SELECT leader, l.rep_id FROM teams JOIN reporting_lines l ON l.manager_id = member
), own AS (
    SELECT rep_id AS member,
           coalesce((SELECT sum(amount) FROM sales s WHERE s.rep_id = l.rep_id), 0) AS sold,
           coalesce((SELECT max(quota) FROM sales_reps r WHERE r.rep_id = l.rep_id), 0) AS quota
    FROM reporting_lines l
)
SELECT leader AS rep_id, (sum(sold) FILTER (member = leader))::DOUBLE AS own_sales,
       count(*) AS team_size, sum(sold)::DOUBLE AS team_sales, sum(quota)::BIGINT AS team_quota,
       sum(sold)::DOUBLE / nullif(sum(quota), 0) AS team_attainment
FROM teams JOIN own USING (member)
GROUP BY leader
