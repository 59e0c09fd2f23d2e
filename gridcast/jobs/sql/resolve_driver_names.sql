WITH lists AS (
    SELECT DISTINCT request_id, string_split(driver_names, ',') AS pieces
    FROM prediction_requests
    WHERE regexp_matches(driver_names, '[^[:space:]]')
), asked AS (
    SELECT request_id, generate_subscripts(pieces, 1)::INT AS slot,
           regexp_replace(unnest(pieces), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS typed
    FROM lists
), hits AS (
    SELECT request_id, slot, typed, driver_id,
           CASE WHEN full_name = typed THEN 1 WHEN name = sought THEN 2
                WHEN driver_id IS NOT NULL THEN 3 ELSE 4 END AS tier
    FROM (SELECT *, lower(typed) AS sought FROM asked)
    LEFT JOIN (SELECT *, lower(full_name) AS name FROM driver_name_directory) ON contains(name, sought)
)
SELECT request_id, slot, typed, ['exact', 'case', 'partial', 'none'][tier] AS match_kind, driver_id
FROM hits
QUALIFY row_number() OVER (PARTITION BY request_id, slot ORDER BY tier, driver_id) = 1
