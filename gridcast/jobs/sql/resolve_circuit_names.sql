WITH asked AS (
    SELECT DISTINCT request_id, regexp_replace(circuit_name, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS typed
    FROM prediction_requests
), hits AS (
    SELECT request_id, typed, circuit_id,
           CASE WHEN circuit_ref = typed THEN 1 WHEN lower(circuit_ref) = lower(typed) THEN 2
                WHEN circuit_id IS NOT NULL THEN 3 ELSE 4 END AS tier
    FROM asked LEFT JOIN circuits ON typed <> '' AND contains(lower(circuit_ref), lower(typed))
)
SELECT request_id, typed, ['exact', 'case', 'partial', 'none'][tier] AS match_kind, circuit_id
FROM hits
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tier, circuit_id) = 1
