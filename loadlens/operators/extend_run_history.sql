-- Latency change of every request since the previous comparable run, over stored and new runs.
-- uses: summarise_runs
WITH new_runs AS (
    SELECT simulation, env, test_type, build_id, max(ts) AS run_time FROM samples WHERE response_time IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT *, max(ts) OVER (PARTITION BY simulation, env, test_type, build_id, users) AS run_time
    FROM summaries ANTI JOIN new_runs USING (simulation, env, test_type, build_id)
),
history AS (
    SELECT simulation, env, test_type, build_id, users, request_name, method, run_time, pct95 FROM stored WHERE ts = run_time
    UNION ALL
    SELECT simulation, env, test_type, build_id, CAST(users AS VARCHAR), request_name, method, run_time, pct95
    FROM summarise_runs JOIN new_runs USING (simulation, env, test_type, build_id)
),
figures AS (
    SELECT simulation, env, test_type, build_id, users, request_name, method, run_time, max(pct95) AS pct95
    FROM history WHERE pct95 IS NOT NULL AND NOT contains(build_id, 'audit_' || simulation || '_') GROUP BY ALL
)
SELECT *, lag(build_id) OVER past AS previous_build_id, lag(pct95) OVER past AS previous_pct95,
       (pct95 - lag(pct95) OVER past) * 100.0::DOUBLE / nullif(lag(pct95) OVER past, 0) AS change_pct
FROM figures
WINDOW past AS (PARTITION BY simulation, test_type, users, request_name, method ORDER BY run_time, build_id, env)
