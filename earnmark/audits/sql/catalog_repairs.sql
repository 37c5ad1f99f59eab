WITH entries AS (
    SELECT product_id, category, margin_pct, count(*) AS copies FROM catalog GROUP BY ALL
), repairs AS (
    SELECT *, nullif((SELECT word FROM unnest(['Software', 'Hardware', 'Services']) known(word),
                          -- Distances are in bytes here, so other characters become one byte first.
                          (SELECT levenshtein(upper(regexp_replace(trim(category, ' '), '[^ -~]', '?', 'g')),
                                              upper(word)) AS edits)
                      WHERE edits <= 2 ORDER BY edits, word LIMIT 1), category) AS suggested_category,
           CASE WHEN margin_pct > 1 AND margin_pct <= 100 THEN margin_pct * 0.01 END AS suggested_margin
    FROM entries
)
SELECT product_id, category, margin_pct::DOUBLE AS margin_pct, copies, suggested_category,
       suggested_margin::DOUBLE AS suggested_margin,
       (SELECT count(*) FROM sales s WHERE s.product_id = r.product_id) AS sales,
       (SELECT coalesce(sum(commission_amt * 0.99), 0) FROM silver s
        WHERE s.product_id = r.product_id AND s.margin_pct = r.margin_pct
          AND r.suggested_margin IS NOT NULL)::DOUBLE AS overpaid
FROM repairs r
WHERE suggested_category IS NOT NULL OR suggested_margin IS NOT NULL
