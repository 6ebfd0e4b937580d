-- Findings of each run sent to each issue channel of its simulation and env.
-- uses: summarise_runs, degradation_rate, missed_rate, error_groups
WITH runs AS (
    SELECT r.simulation, r.env, r.test_type, r.build_id, d.degradation_rate, m.missed_rate,
           EXISTS (SELECT 1 FROM error_groups g WHERE g.simulation = r.simulation AND g.env = r.env
                   AND g.test_type = r.test_type AND g.build_id = r.build_id) AS has_errors
    FROM (SELECT DISTINCT simulation, env, test_type, build_id FROM summarise_runs) r
    JOIN degradation_rate d USING (simulation, env, test_type, build_id)
    JOIN missed_rate m USING (simulation, env, test_type, build_id)
),
pairs AS (
    SELECT r.*, c.channel_id, c.kind, c.kind IN ('issue_tracker', 'work_items') AS tracker,
           coalesce(c.check_functional_errors, false) AS f_on,
           coalesce(c.check_performance_degradation, false) AS d_on,
           coalesce(c.check_missed_thresholds, false) AS m_on,
           coalesce(c.degradation_limit, 20.0) AS d_limit, coalesce(c.missed_limit, 50.0) AS m_limit
    FROM runs r JOIN channels c USING (simulation, env)
    WHERE c.kind IN ('issue_tracker', 'work_items', 'engagement')
)
SELECT simulation, env, test_type, build_id, channel_id, kind, 'errors' AS finding FROM pairs
WHERE CASE WHEN tracker THEN f_on AND has_errors ELSE has_errors END
UNION ALL
SELECT simulation, env, test_type, build_id, channel_id, kind, 'performance_degradation' FROM pairs
WHERE CASE WHEN tracker THEN d_on AND degradation_rate > d_limit ELSE degradation_rate > 0 END
UNION ALL
SELECT simulation, env, test_type, build_id, channel_id, kind, 'missed_thresholds' FROM pairs
WHERE CASE WHEN tracker THEN m_on AND missed_rate > m_limit ELSE missed_rate > 0 END
