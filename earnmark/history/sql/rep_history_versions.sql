WITH daily AS (
    SELECT *, (name, region, tier, quota) AS attributes FROM rep_revisions
    QUALIFY row_number() OVER (PARTITION BY rep_id, effective_date ORDER BY revision_id DESC) = 1
), versions AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY rep_id ORDER BY effective_date)
)
SELECT rep_id, (row_number() OVER timeline)::INT AS version, name, region, tier, quota,
       effective_date AS valid_from, lead(effective_date) OVER timeline AS valid_to,
       lead(effective_date) OVER timeline IS NULL AS is_current
FROM versions
WINDOW timeline AS (PARTITION BY rep_id ORDER BY effective_date)
