SELECT * FROM histories_without_circuit WHERE circuit_id IS NOT NULL
