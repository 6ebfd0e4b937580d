-- Rank-sum test of each request's latencies against those of the test's previous run.
WITH timed AS (
    SELECT * FROM samples WHERE response_time IS NOT NULL AND NOT contains(build_id, 'audit_' || simulation || '_')
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY simulation, env, test_type ORDER BY started, build_id) AS place
    FROM (SELECT simulation, env, test_type, build_id, min(ts) AS started FROM timed GROUP BY ALL)
),
pairs AS (
    SELECT now.simulation, now.env, now.test_type, now.build_id, before.build_id AS previous_build_id
    FROM runs now JOIN runs before USING (simulation, env, test_type) WHERE before.place = now.place - 1
),
both_runs AS (
    SELECT p.*, t.request_name, t.method, t.response_time, 1 AS side FROM pairs p JOIN timed t USING (simulation, env, test_type, build_id)
    UNION ALL
    SELECT p.*, t.request_name, t.method, t.response_time, 0 AS side FROM pairs p
    JOIN timed t ON (t.simulation, t.env, t.test_type, t.build_id) = (p.simulation, p.env, p.test_type, p.previous_build_id)
),
ranked AS (
    SELECT *, rank() OVER series + (count(*) OVER tied - 1) / 2.0 AS mid_rank, count(*) OVER tied AS t
    FROM both_runs
    WINDOW series AS (PARTITION BY simulation, env, test_type, build_id, request_name, method ORDER BY response_time),
           tied AS (PARTITION BY simulation, env, test_type, build_id, request_name, method, response_time)
),
figures AS (
    SELECT simulation, env, test_type, build_id, request_name, method, previous_build_id,
           sum(side)::DOUBLE AS n, sum(1 - side)::DOUBLE AS m, sum(t::DOUBLE * t - 1) AS ties,
           sum(mid_rank::DOUBLE) FILTER (side = 1) AS ranks,
           floor(quantile_cont(response_time, 0.95) FILTER (side = 1) + 1e-6)::BIGINT AS pct95,
           floor(quantile_cont(response_time, 0.95) FILTER (side = 0) + 1e-6)::BIGINT AS previous_pct95,
           min(response_time) = max(response_time) AS equal
    FROM ranked GROUP BY ALL HAVING n > 0 AND m > 0
),
tested AS (
    SELECT *, (ranks - n * (n + 1) / 2) AS u, sqrt(n * m / 12 * (n + m + 1 - ties / ((n + m) * (n + m - 1)))) AS spread FROM figures
)
SELECT simulation, env, test_type, build_id, request_name, method, previous_build_id, pct95, previous_pct95,
       u / (n * m) AS slower_share, CASE WHEN NOT equal THEN (u - n * m / 2) / spread END AS z, coalesce(NOT equal AND (u - n * m / 2) / spread > 3, false) AS confirmed
FROM tested
