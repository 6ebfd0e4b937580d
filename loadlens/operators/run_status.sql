-- Final status of each run with its headline figures.
-- uses: summarise_runs, degradation_rate, missed_rate, normalised_gates
WITH total AS (
    SELECT * FROM summarise_runs WHERE is_total
),
gate_fail AS (
    SELECT m.simulation, m.env, m.test_type, m.build_id,
           bool_or(g.check_missed_thresholds AND m.missed_rate > g.missed_limit) AS failed
    FROM missed_rate m JOIN normalised_gates g USING (simulation, env) GROUP BY ALL
)
SELECT t.simulation, t.env, t.test_type, t.build_id,
       CASE WHEN m.checks = 0 THEN 'Finished' WHEN coalesce(f.failed, false) THEN 'Failed' ELSE 'Success' END AS status,
       CAST(trunc(m.missed_rate) AS BIGINT) AS missed_rate,
       coalesce(d.degradation_rate, 0.0) AS degradation_rate, m.checks,
       t.users, t.duration, t.min, t.max, t.mean, t.pct50, t.pct95
FROM total t
JOIN missed_rate m USING (simulation, env, test_type, build_id)
LEFT JOIN degradation_rate d USING (simulation, env, test_type, build_id)
LEFT JOIN gate_fail f USING (simulation, env, test_type, build_id)
