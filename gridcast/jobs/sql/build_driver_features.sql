SELECT qualify_id, race_id, driver_id, circuit_id,
       has_circuit_history,
       if(has_circuit_history, circuit_races_count, 0) AS circuit_races_count,
       if(has_circuit_history, circuit_avg_position, 10) AS circuit_avg_position,
       if(has_circuit_history, circuit_best_position, 20) AS circuit_best_position,
       coalesce(circuit_avg_q1_time, avg(q1_time) OVER () + 0.5) AS circuit_avg_q1_time,
       circuit_avg_q2_time, circuit_avg_q3_time,
       if(has_circuit_history, circuit_recent_form, 10) AS circuit_recent_form,
       if(has_circuit_history, circuit_improvement_trend, 0) AS circuit_improvement_trend,
       has_general_history,
       if(has_general_history, total_races, 0) AS total_races,
       if(has_general_history, general_avg_position, 10) AS general_avg_position,
       if(has_general_history, general_best_position, 20) AS general_best_position,
       if(has_general_history, recent_form_position, 10) AS recent_form_position,
       if(has_general_history, recent_form_trend, 0) AS recent_form_trend,
       if(has_general_history, consistency_score, 0.4) AS consistency_score,
       if(has_general_history, q3_reach_rate, 0.2) AS q3_reach_rate,
       if(has_general_history, top_five_rate, 0.1) AS top_five_rate,
       if(has_general_history, pole_rate, 0.02) AS pole_rate,
       has_comparison_data,
       if(has_comparison_data, position_vs_field, 0) AS position_vs_field,
       if(has_comparison_data, percentile_rank, 50) AS percentile_rank,
       if(has_comparison_data, outperformance_rate, 0.5) AS outperformance_rate,
       has_teammate_data,
       if(has_teammate_data, teammate_gap, 0) AS teammate_gap,
       if(has_teammate_data, beats_teammate::DOUBLE, 0.5) AS beats_teammate
FROM build_feature_matrix
