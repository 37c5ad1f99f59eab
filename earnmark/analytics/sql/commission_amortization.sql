WITH costs AS (
    SELECT region, category, date_trunc('month', date)::DATE AS booked,
           round_even((sum(commission_amt) * 10000000)::HUGEINT / 100000, 0)::HUGEINT AS cents,
           CASE category WHEN 'Software' THEN 36 WHEN 'Hardware' THEN 24 WHEN 'Services' THEN 12
                ELSE 1 END AS term
    FROM silver WHERE date IS NOT NULL AND commission_amt IS NOT NULL GROUP BY 1, 2, 3
), schedule AS (
    SELECT *, unnest(generate_series(1, term)) AS part FROM costs
)
SELECT region, category, (booked + to_months(part::INT - 1))::DATE AS month,
       coalesce(sum(cents) FILTER (part = 1), 0) / 100 AS capitalized,
       sum(cents * part // term - cents * (part - 1) // term) / 100 AS amortized,
       sum(cents - cents * part // term) / 100 AS "deferred"
FROM schedule GROUP BY 1, 2, 3
