WITH sellers AS (
    SELECT rep_id, (sum(amount) * 100)::HUGEINT AS cents
    FROM sales WHERE rep_id IN (SELECT rep_id FROM sales_reps) GROUP BY rep_id HAVING sum(amount) > 0
), shares AS (
    SELECT *, 2500000000 * cents // sum(cents) OVER () AS whole,
           2500000000 * cents % sum(cents) OVER () AS remainder
    FROM sellers
)
SELECT rep_id, cents::BIGINT AS sales_cents,
       (whole + (row_number() OVER (ORDER BY remainder DESC, rep_id)
                 <= 2500000000 - sum(whole) OVER ())::INT)::BIGINT AS bonus_cents
FROM shares
