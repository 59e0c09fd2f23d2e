WITH ids AS (
    SELECT column_name, id_value, bool_or(year <= 2024) AS is_old, bool_or(year = 2025) AS is_new
    FROM build_enhanced_qualifying UNPIVOT (id_value FOR column_name IN (driver_id, constructor_id, circuit_id))
    WHERE year <= 2025
    GROUP BY ALL
), ranked AS (
    SELECT *, bool_or(NOT is_old) OVER (PARTITION BY column_name) AS refitted,
           if(is_old, row_number() OVER (PARTITION BY column_name, is_old ORDER BY id_value) - 1, NULL) AS old_code,
           if(is_new, row_number() OVER (PARTITION BY column_name, is_new ORDER BY id_value) - 1, NULL) AS fresh
    FROM ids
)
SELECT column_name, id_value, old_code, if(refitted, fresh, old_code) AS new_code, refitted FROM ranked
