-- What every run holds in the raw tables, and whether it is recent enough to stay.
WITH held AS (
    SELECT simulation, env, test_type, build_id, ts AS run_time, 1 AS s, 0 AS g, 0 AS r, 0 AS e FROM samples
    UNION ALL SELECT simulation, env, test_type, build_id, NULL, 0, 1, 0, 0 FROM user_samples
    UNION ALL SELECT simulation, env, test_type, build_id, NULL, 0, 0, 1, 0 FROM jtl_lines
    UNION ALL SELECT simulation, env, test_type, build_id, NULL, 0, 0, 0, 1 FROM error_lines
)
SELECT simulation, env, test_type, build_id, max(run_time) AS run_time,
       coalesce(max(run_time) >= (SELECT max(ts) FROM samples) - INTERVAL 336 HOURS, true) AS kept,
       sum(s)::BIGINT AS sample_rows, sum(g)::BIGINT AS gauge_rows, sum(r)::BIGINT AS result_lines, sum(e)::BIGINT AS error_lines
FROM held GROUP BY ALL
