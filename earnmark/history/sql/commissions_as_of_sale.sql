WITH rates AS (
    SELECT *, CASE tier WHEN 'Senior' THEN 0.08 WHEN 'Mid' THEN 0.06 ELSE 0.04 END AS rate
    FROM rep_revisions
), priced AS (
    SELECT s.rep_id, coalesce(s.amount * p.margin_pct, 0) AS margin,
           (SELECT arg_max(rate, (effective_date, revision_id)) FROM rates r
            WHERE r.rep_id = s.rep_id AND r.effective_date <= s.date) AS rate_then,
           (SELECT arg_max(rate, (effective_date, revision_id)) FROM rates r
            WHERE r.rep_id = s.rep_id) AS rate_latest
    FROM sales s LEFT JOIN catalog p ON s.product_id = p.product_id
)
SELECT rep_id, count(*) AS sales, count(*) - count(rate_then) AS uncovered_sales,
       sum(margin * coalesce(rate_then, 0.04))::DOUBLE AS commission_then,
       sum(margin * coalesce(rate_latest, 0.04))::DOUBLE AS commission_latest,
       sum(margin * (coalesce(rate_latest, 0.04) - coalesce(rate_then, 0.04)))::DOUBLE AS overpaid
FROM priced
GROUP BY rep_id
