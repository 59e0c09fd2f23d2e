-- The lap-time features as filled numbers, not yet scaled.
WITH coded AS (
    SELECT * EXCLUDE (race_id, driver_id, circuit_id, constructor_id, year, position) REPLACE (
        coalesce(beats_teammate::INT, 2) AS beats_teammate,
        dense_rank() OVER (ORDER BY coalesce(circuit_type, 'unknown')) - 1 AS circuit_type
    )
    FROM build_feature_matrix
    WHERE q1_time IS NOT NULL
), numbers AS (
    SELECT qualify_id, COLUMNS(* EXCLUDE (qualify_id))::DOUBLE FROM coded
)
SELECT qualify_id,
       coalesce(COLUMNS(* EXCLUDE (qualify_id)), median(COLUMNS(* EXCLUDE (qualify_id))) OVER (), 0)
FROM numbers
