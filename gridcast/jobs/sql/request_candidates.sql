WITH line_ups AS (
    SELECT request_id, slot, driver_id, false AS is_default FROM resolve_driver_names
    UNION
    SELECT request_id, slot, driver_id, true
    FROM prediction_requests
    JOIN current_drivers ON NOT regexp_matches(coalesce(driver_names, ''), '[^[:space:]]')
)
SELECT request_id, slot, circuit_id, driver_id, is_default
FROM line_ups JOIN resolve_circuit_names USING (request_id)
WHERE circuit_id IS NOT NULL AND driver_id IS NOT NULL
