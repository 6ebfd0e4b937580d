-- Minute by minute: active users, requests, failures and 95th percentile of each run.
WITH minutes AS (
    SELECT simulation, env, test_type, build_id, epoch_us(ts) // 60000000 + 1 AS minute, count(*) AS total,
           count(*) FILTER (WHERE status IS DISTINCT FROM 'OK') AS ko,
           CAST(floor(quantile_cont(coalesce(response_time, 0), 0.95) + 1e-6) AS BIGINT) AS pct95
    FROM samples GROUP BY ALL
),
peaks AS (
    SELECT simulation, env, test_type, build_id, lg_id, epoch_us(ts) // 60000000 + 1 AS minute, max(active) AS active
    FROM user_samples GROUP BY ALL
),
users AS (
    SELECT simulation, env, test_type, build_id, minute, CAST(sum(active) AS BIGINT) AS active_users FROM peaks GROUP BY ALL
)
SELECT simulation, env, test_type, build_id, strftime(make_timestamp(minute * 60000000), '%Y-%m-%dT%H:%M:%SZ') AS time,
       active_users, total, ko, pct95
FROM minutes LEFT JOIN users USING (simulation, env, test_type, build_id, minute)
