-- One digest per run and email channel with recipients.
-- uses: summarise_runs, run_status, missed_rate, gate_checks
WITH reasons AS (
    SELECT simulation, env, test_type, build_id, list(message ORDER BY type) AS reasons
    FROM gate_checks WHERE status = 'Failed' GROUP BY ALL
)
SELECT s.simulation, s.env, s.test_type, s.build_id, c.channel_id, c.recipients, s.status, s.degradation_rate,
       m.missed_rate,
       CAST((2 * 10000 * t.ko + t.total) // (2 * t.total) AS DOUBLE) / 100 AS error_rate,
       coalesce(r.reasons, []) AS reasons
FROM run_status s
JOIN missed_rate m USING (simulation, env, test_type, build_id)
JOIN (SELECT * FROM summarise_runs WHERE is_total) t USING (simulation, env, test_type, build_id)
JOIN channels c ON c.simulation = s.simulation AND c.env = s.env
LEFT JOIN reasons r USING (simulation, env, test_type, build_id)
WHERE c.kind = 'email' AND len(coalesce(c.recipients, [])) > 0
