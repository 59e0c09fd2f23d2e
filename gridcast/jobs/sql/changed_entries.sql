-- The entries once the whole feed is applied.
WITH winners AS (
    SELECT * FROM qualifying_feed
    QUALIFY row_number() OVER (PARTITION BY qualify_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id, 'kept' AS origin
FROM qualifying
WHERE qualify_id NOT IN (SELECT qualify_id FROM winners)
UNION ALL
SELECT qualify_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, change_id,
       CASE WHEN qualify_id IN (SELECT qualify_id FROM qualifying) THEN 'updated' ELSE 'inserted' END
FROM winners
WHERE NOT deleted
