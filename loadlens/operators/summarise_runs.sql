-- Run summary: one row per run, request and method plus a total row per run.
WITH s AS (
    SELECT * FROM samples WHERE response_time IS NOT NULL
),
peaks AS (
    SELECT simulation, env, test_type, build_id, lg_id, max(user_count) AS peak
    FROM user_samples GROUP BY ALL
),
users AS (
    SELECT simulation, env, test_type, build_id, CAST(coalesce(sum(peak), 0) AS BIGINT) AS users
    FROM peaks GROUP BY ALL
),
bounds AS (
    SELECT simulation, env, test_type, build_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM s GROUP BY ALL
),
first_rt AS (
    SELECT s.simulation, s.env, s.test_type, s.build_id, max(s.response_time) AS rt
    FROM s JOIN bounds b USING (simulation, env, test_type, build_id)
    WHERE s.ts = b.first_ts GROUP BY ALL
),
dur AS (
    SELECT b.simulation, b.env, b.test_type, b.build_id,
           CAST(floor(epoch_us(b.last_ts) / 1000000) AS BIGINT)
             - (CAST(floor(epoch_us(b.first_ts) / 1000000) AS BIGINT) - CAST(floor(f.rt / 1000) AS BIGINT)) AS duration
    FROM bounds b JOIN first_rt f USING (simulation, env, test_type, build_id)
),
agg AS (
    SELECT simulation, env, test_type, build_id, request_name, method,
           grouping(request_name) > 0 AS is_total,
           count(*) AS total,
           count(*) FILTER (WHERE status = 'OK') AS ok,
           count(*) FILTER (WHERE status = 'KO') AS ko,
           count(*) FILTER (WHERE status_code LIKE '1%') AS s1xx,
           count(*) FILTER (WHERE status_code LIKE '2%') AS s2xx,
           count(*) FILTER (WHERE status_code LIKE '3%') AS s3xx,
           count(*) FILTER (WHERE status_code LIKE '4%') AS s4xx,
           count(*) FILTER (WHERE status_code LIKE '5%') AS s5xx,
           count(*) FILTER (WHERE status_code IS NULL OR NOT regexp_matches(status_code, '[1-5]')) AS s_other,
           min(response_time) AS min, max(response_time) AS max,
           sum(response_time) AS lat_sum,
           quantile_cont(response_time, 0.50) AS q50, quantile_cont(response_time, 0.75) AS q75,
           quantile_cont(response_time, 0.90) AS q90, quantile_cont(response_time, 0.95) AS q95,
           quantile_cont(response_time, 0.99) AS q99
    FROM s
    GROUP BY GROUPING SETS ((simulation, env, test_type, build_id, request_name, method),
                            (simulation, env, test_type, build_id))
)
SELECT a.simulation, a.env, a.test_type, a.build_id,
       CASE WHEN a.is_total THEN 'All' ELSE a.request_name END AS request_name,
       CASE WHEN a.is_total THEN 'All' ELSE a.method END AS method,
       a.is_total,
       coalesce(u.users, 0) AS users,
       d.duration,
       a.total, a.ok, a.ko, a.s1xx, a.s2xx, a.s3xx, a.s4xx, a.s5xx, a.s_other,
       a.min, a.max,
       CAST((2 * 100 * a.lat_sum + a.total) // (2 * a.total) AS DOUBLE) / 100 AS mean,
       CASE WHEN d.duration > 0
            THEN CAST((2 * 1000 * a.total + d.duration) // (2 * d.duration) AS DOUBLE) / 1000 END AS throughput,
       CAST(floor(a.q50 + 1e-6) AS BIGINT) AS pct50, CAST(floor(a.q75 + 1e-6) AS BIGINT) AS pct75,
       CAST(floor(a.q90 + 1e-6) AS BIGINT) AS pct90, CAST(floor(a.q95 + 1e-6) AS BIGINT) AS pct95,
       CAST(floor(a.q99 + 1e-6) AS BIGINT) AS pct99
FROM agg a
JOIN dur d USING (simulation, env, test_type, build_id)
LEFT JOIN users u USING (simulation, env, test_type, build_id)
