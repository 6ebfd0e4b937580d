-- Summary rows whose p95 is above a baseline row of the same request name.
-- uses: summarise_runs
SELECT s.simulation, s.env, s.test_type, s.build_id, s.request_name, s.method, s.is_total,
       b.method AS baseline_method, 'response_time' AS target,
       CAST(s.pct95 AS DOUBLE) AS metric, CAST(b.pct95 AS DOUBLE) AS baseline
FROM summarise_runs s
JOIN baselines b ON s.simulation = b.simulation AND s.env = b.env AND s.request_name = b.request_name
WHERE s.pct95 IS NOT NULL AND b.pct95 IS NOT NULL AND CAST(trunc(s.pct95) AS BIGINT) > CAST(trunc(b.pct95) AS BIGINT)
