SELECT race_id, w.race_id IS NOT NULL AS has_report,
       coalesce(race_prcp > 0.01, false)::INT AS race_prcp_binary,
       coalesce(quali_prcp > 0.01, false)::INT AS quali_prcp_binary,
       coalesce(fp1_prcp > 0.01, false)::INT AS fp1_prcp_binary,
       coalesce(fp2_prcp > 0.01, false)::INT AS fp2_prcp_binary,
       coalesce(fp3_prcp > 0.01, false)::INT AS fp3_prcp_binary,
       coalesce(sprint_prcp > 0.01, false)::INT AS sprint_prcp_binary,
       greatest(race_prcp_binary, quali_prcp_binary, fp1_prcp_binary, fp2_prcp_binary,
                fp3_prcp_binary, sprint_prcp_binary) AS is_raining
FROM races FULL JOIN first_reports w USING (race_id)
