-- Every summarised run paired with the baseline rows of its simulation and env.
-- uses: summarise_runs
SELECT r.simulation, r.env, r.test_type, r.build_id, b.build_id AS baseline_build_id, b.request_name, b.method,
       CASE WHEN regexp_full_match(b.users, '[+-]?[0-9]+') THEN TRY_CAST(b.users AS BIGINT) END AS baseline_users,
       CASE WHEN regexp_full_match(b.duration, '[+-]?[0-9]+') THEN TRY_CAST(b.duration AS BIGINT) END AS baseline_duration,
       b.total, b.ko, b.throughput, b.pct95
FROM (SELECT DISTINCT simulation, env, test_type, build_id FROM summarise_runs) r
JOIN baselines b USING (simulation, env)
