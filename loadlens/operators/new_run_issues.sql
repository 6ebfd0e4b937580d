-- Run-level issues not yet filed, once per channel and hash.
-- uses: alert_routing
WITH cand AS (
    SELECT a.*, c.policy,
           sha256(a.simulation || CASE WHEN a.finding = 'performance_degradation' THEN ' performance degradation'
                                       ELSE ' missed thresholds' END) AS issue_hash,
           CASE WHEN a.finding = 'performance_degradation' THEN 'Performance degradation in test: '
                ELSE 'Missed thresholds in test: ' END || a.simulation AS title
    FROM alert_routing a JOIN channels c USING (channel_id)
    WHERE a.finding IN ('performance_degradation', 'missed_thresholds')
),
fresh AS (
    SELECT * FROM cand x
    WHERE NOT EXISTS (
        SELECT 1 FROM filed_issues f
        WHERE f.channel = x.kind AND CASE x.policy
            WHEN 'label_title' THEN f.issue_hash = x.issue_hash AND f.title = x.title
            WHEN 'body_contains' THEN contains(f.description, x.issue_hash)
            WHEN 'open_only' THEN f.issue_hash = x.issue_hash AND f.state = 'Open'
            ELSE false END
    )
),
starts AS (
    SELECT simulation, env, test_type, build_id, min(ts) AS run_start FROM samples GROUP BY ALL
),
ranked AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.channel_id, f.issue_hash ORDER BY s.run_start, f.build_id) AS n
    FROM fresh f LEFT JOIN starts s USING (simulation, env, test_type, build_id)
)
SELECT simulation, env, test_type, build_id, channel_id, kind, issue_hash, title FROM ranked WHERE n = 1
