-- Throughput of successful samples per second and error rate per run.
-- uses: jtl_summary, jtl_duration
WITH sums AS (
    SELECT simulation, env, test_type, build_id, sum(ok) AS ok, sum(ko) AS ko FROM jtl_summary GROUP BY ALL
)
SELECT s.simulation, s.env, s.test_type, s.build_id, CAST(s.ok AS BIGINT) AS ok, CAST(s.ko AS BIGINT) AS ko, d.duration,
       CASE WHEN d.duration > 0 THEN CAST((2 * 100 * s.ok + d.duration) // (2 * d.duration) AS DOUBLE) / 100 END AS throughput,
       CAST((2 * 10000 * s.ko + (s.ok + s.ko)) // (2 * (s.ok + s.ko)) AS DOUBLE) / 100 AS error_rate
FROM sums s LEFT JOIN jtl_duration d USING (simulation, env, test_type, build_id)
