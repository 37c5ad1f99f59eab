WITH known AS (
    SELECT ['amount', 'quota', 'margin_pct', 'commission_rate', 'commission_amt'] AS numeric_names,
           ['txn_id', 'rep_id', 'product_id', 'status', 'name', 'region', 'tier', 'product_name',
            'category'] AS text_names
), rules AS (
    SELECT q.*, list_position(numeric_names, column_name) AS number_at,
           list_position(numeric_names, other_column) AS other_at,
           list_position(text_names, column_name) AS text_at
    FROM quality_rules q, known
), cells AS (
    SELECT rule_id, numbers[number_at] AS number, numbers[other_at] AS other,
           coalesce(texts[text_at], numbers[number_at]::VARCHAR,
                    CASE WHEN column_name = 'date' THEN date::VARCHAR END) AS value
    FROM rules, (
        SELECT [amount, quota, margin_pct, commission_rate, commission_amt]::DECIMAL(30, 7)[] AS numbers,
               [txn_id, rep_id, product_id, status, name, region, tier, product_name, category] AS texts,
               date
        FROM silver
    )
), counted AS (
    SELECT *, number::VARCHAR::DOUBLE AS nearest, count(*) OVER (PARTITION BY rule_id, value) AS copies
    FROM cells
), offences AS (
    SELECT rule_id, count(*) AS offenders
    FROM counted JOIN rules USING (rule_id)
    WHERE CASE kind
        WHEN 'not_null' THEN value IS NULL
        WHEN 'between' THEN nearest < min_value OR nearest > max_value
        WHEN 'in_set' THEN value IS NOT NULL AND NOT coalesce(list_contains(allowed_values, value), false)
        WHEN 'greater_than' THEN (number IS NULL) <> (other IS NULL) OR number <= other
        WHEN 'unique' THEN value IS NOT NULL AND copies > 1 END
    GROUP BY rule_id
), judged AS (
    SELECT rule_id, CASE WHEN CASE
        WHEN kind IN ('not_null', 'unique') THEN coalesce(number_at, text_at) > 0 OR column_name = 'date'
        WHEN kind = 'between' THEN number_at > 0
        WHEN kind = 'in_set' THEN text_at > 0
        WHEN kind = 'greater_than' THEN number_at > 0 AND other_at > 0
    END THEN coalesce(offenders, 0) END AS unexpected_count
    FROM rules LEFT JOIN offences USING (rule_id)
)
SELECT rule_id,
       CASE WHEN unexpected_count = 0 THEN 'passed' WHEN unexpected_count > 0 THEN 'failed'
            ELSE 'invalid' END AS outcome,
       unexpected_count
FROM judged
