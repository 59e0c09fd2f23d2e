SELECT * EXCLUDE (circuit_id) FROM histories_without_circuit WHERE circuit_id IS NULL
