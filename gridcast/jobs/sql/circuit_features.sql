SELECT circuit_id, c.circuit_ref IS NOT NULL AS listed,
       CASE WHEN NOT listed THEN 5000 WHEN isfinite(c.length) THEN c.length END AS circuit_length,
       CASE WHEN listed THEN c.type ELSE 'unknown' END AS circuit_type,
       c.alt AS altitude,
       CASE c.type WHEN 'street' THEN 0 WHEN 'permanent' THEN 1 WHEN 'temporary' THEN 2 ELSE 3 END AS type_code
FROM circuits c FULL JOIN (SELECT DISTINCT circuit_id FROM races) USING (circuit_id)
