-- Enabled quality-gate checks of each run against their limits.
-- uses: summarise_runs, degradation_rate, missed_rate, normalised_gates
WITH rates AS (
    SELECT t.simulation, t.env, t.test_type, t.build_id,
           CAST((2 * 10000 * t.ko + t.total) // (2 * t.total) AS DOUBLE) / 100 AS error_rate,
           coalesce(d.degradation_rate, 0.0) AS degradation_rate, m.missed_rate
    FROM summarise_runs t
    LEFT JOIN degradation_rate d USING (simulation, env, test_type, build_id)
    JOIN missed_rate m USING (simulation, env, test_type, build_id)
    WHERE t.is_total
),
checks AS (
    SELECT r.simulation, r.env, r.test_type, r.build_id, 'functional_errors' AS type, 'Functional Errors' AS label,
           g.check_functional_errors AS enabled, r.error_rate AS rate, g.error_rate_limit AS "limit"
    FROM rates r JOIN normalised_gates g USING (simulation, env)
    UNION ALL
    SELECT r.simulation, r.env, r.test_type, r.build_id, 'performance_degradation', 'Performance Degradation',
           g.check_performance_degradation, r.degradation_rate, g.degradation_limit
    FROM rates r JOIN normalised_gates g USING (simulation, env)
    UNION ALL
    SELECT r.simulation, r.env, r.test_type, r.build_id, 'missed_thresholds', 'Missed Thresholds',
           g.check_missed_thresholds, r.missed_rate, g.missed_limit
    FROM rates r JOIN normalised_gates g USING (simulation, env)
)
SELECT simulation, env, test_type, build_id, type, rate, "limit",
       CASE WHEN coalesce(rate > "limit", false) THEN 'Failed' ELSE 'Success' END AS status,
       label || ' rate ' || coalesce(CAST(rate AS VARCHAR), 'None') || ' %'
         || CASE WHEN coalesce(rate > "limit", false) THEN ' is higher than the limit of ' ELSE ' is within the limit of ' END
         || coalesce(CAST("limit" AS VARCHAR), 'None') || ' %' AS message
FROM checks WHERE enabled
