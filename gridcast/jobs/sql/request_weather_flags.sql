WITH wet AS (SELECT text FROM rain_texts WHERE amount > 0)
SELECT DISTINCT request_id,
       EXISTS (FROM wet WHERE text = race_prcp)::INT AS race_prcp_binary,
       EXISTS (FROM wet WHERE text = quali_prcp)::INT AS quali_prcp_binary,
       EXISTS (FROM wet WHERE text = fp1_prcp)::INT AS fp1_prcp_binary,
       EXISTS (FROM wet WHERE text = fp2_prcp)::INT AS fp2_prcp_binary,
       EXISTS (FROM wet WHERE text = fp3_prcp)::INT AS fp3_prcp_binary,
       EXISTS (FROM wet WHERE text = sprint_prcp)::INT AS sprint_prcp_binary,
       coalesce(regexp_full_match(raining, '[[:space:]]*[yY][[:space:]]*'), false)::INT AS is_raining
FROM prediction_requests
