-- Stored summary rows of every stored run, users and duration as whole numbers.
SELECT simulation, env, test_type, build_id,
       CASE WHEN regexp_full_match(users, '[+-]?[0-9]+') THEN TRY_CAST(users AS BIGINT) END AS users,
       CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN TRY_CAST(duration AS BIGINT) END AS duration,
       ts, request_name, method, throughput, total, ok, ko, s1xx, s2xx, s3xx, s4xx, s5xx, s_other,
       min, max, mean, pct50, pct75, pct90, pct95, pct99
FROM summaries
