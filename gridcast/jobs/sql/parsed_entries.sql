-- Every entry with its race and both readings of its stage times.
SELECT e.*, a.seconds AS q1_time, b.seconds AS q2_time, c.seconds AS q3_time,
       a.lenient_seconds AS q1_seconds, b.lenient_seconds AS q2_seconds, c.lenient_seconds AS q3_seconds,
       least(q1_seconds, q2_seconds, q3_seconds) AS best_time
FROM build_enhanced_qualifying e
LEFT JOIN lap_texts a ON a.text = e.q1
LEFT JOIN lap_texts b ON b.text = e.q2
LEFT JOIN lap_texts c ON c.text = e.q3
