-- Samples that remain once runs opted in to purging (and summarised) are dropped.
-- uses: normalised_gates
SELECT s.* FROM samples s
WHERE NOT EXISTS (
    SELECT 1 FROM samples l JOIN normalised_gates g USING (simulation, env)
    WHERE g.delete_raw AND l.response_time IS NOT NULL
      AND l.simulation = s.simulation AND l.env = s.env AND l.test_type = s.test_type AND l.build_id = s.build_id
)
