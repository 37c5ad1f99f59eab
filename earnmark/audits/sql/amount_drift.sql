WITH priced AS (
    SELECT amount, date FROM sales WHERE amount IS NOT NULL AND year(date) >= 2023
), baseline AS (
    SELECT list(amount ORDER BY amount) AS amounts, count(*) AS n FROM priced WHERE year(date) = 2023
), deciles AS (
    SELECT [amounts[ceil(k * n / 10)::BIGINT] FOR k IN range(1, 10)] AS edges FROM baseline WHERE n > 0
), binned AS (
    SELECT CASE WHEN year(date) > 2023 THEN date_trunc('month', date)::DATE END AS month,
           len([e FOR e IN edges IF e < amount]) AS bin
    FROM priced, deciles
), shares AS (
    SELECT month, k, count(*) AS n, (count(*) FILTER (bin = k) + 1) / (count(*) + 10) AS part
    FROM binned, range(10) bins(k) GROUP BY month, k
)
SELECT p.month, p.n AS sales, sum((p.part - q.part) * ln(p.part / q.part)) AS psi, psi > 0.1 AS drifted
FROM shares p JOIN shares q ON p.k = q.k AND q.month IS NULL
WHERE p.month IS NOT NULL
GROUP BY p.month, p.n
