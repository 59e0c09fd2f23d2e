-- Every readable amount of rain in the reports and the requests.
WITH texts AS (
    SELECT unnest([race_prcp, quali_prcp, fp1_prcp, fp2_prcp, fp3_prcp, sprint_prcp]) AS text
    FROM race_weather
    UNION
    SELECT unnest([race_prcp, quali_prcp, fp1_prcp, fp2_prcp, fp3_prcp, sprint_prcp])
    FROM prediction_requests
), stripped AS (
    SELECT text, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS core FROM texts
)
SELECT text, try_cast(core AS DOUBLE) AS amount
FROM stripped
WHERE regexp_full_match(core, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(core AS DOUBLE))
