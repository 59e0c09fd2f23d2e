WITH inputs AS (
    SELECT qualify_id, is_test, driver_code, constructor_code, circuit_code, is_raining,
           a.* EXCLUDE (qualify_id, driver_id)
    FROM encode_ids_unseen_fallback
    JOIN advanced_form_features a USING (qualify_id)
    JOIN merge_position_dataset USING (qualify_id)
), filled AS (
    SELECT {'id': qualify_id, 'is_test': is_test, 'position': position} AS kept,
           coalesce(COLUMNS(* EXCLUDE (qualify_id, is_test, position))::DOUBLE,
                    median(COLUMNS(* EXCLUDE (qualify_id, is_test, position))) FILTER (NOT is_test) OVER (), 0)
    FROM inputs
)
SELECT kept.id AS qualify_id, kept.is_test AS is_test,
       (COLUMNS(* EXCLUDE (kept)) - avg(COLUMNS(* EXCLUDE (kept))) FILTER (NOT kept.is_test) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (kept))) FILTER (NOT kept.is_test) OVER (), 0), 1),
       kept.position AS position
FROM filled
