-- Whole-run latency figures with nearest-rank percentiles and summed request totals.
-- uses: summarise_runs
WITH ranked AS (
    SELECT simulation, env, test_type, build_id, response_time,
           row_number() OVER (PARTITION BY simulation, env, test_type, build_id ORDER BY response_time) AS pos,
           count(*) OVER (PARTITION BY simulation, env, test_type, build_id) AS n
    FROM samples WHERE response_time IS NOT NULL
),
lat AS (
    SELECT simulation, env, test_type, build_id,
           min(response_time) AS min, max(response_time) AS max,
           CAST((2 * sum(response_time) + count(*)) // (2 * count(*)) AS BIGINT) AS mean,
           max(response_time) FILTER (WHERE pos = greatest(1, (2 * n * 50 + 100) // 200)) AS pct50,
           max(response_time) FILTER (WHERE pos = greatest(1, (2 * n * 75 + 100) // 200)) AS pct75,
           max(response_time) FILTER (WHERE pos = greatest(1, (2 * n * 90 + 100) // 200)) AS pct90,
           max(response_time) FILTER (WHERE pos = greatest(1, (2 * n * 95 + 100) // 200)) AS pct95,
           max(response_time) FILTER (WHERE pos = greatest(1, (2 * n * 99 + 100) // 200)) AS pct99
    FROM ranked GROUP BY ALL
),
sums AS (
    SELECT simulation, env, test_type, build_id, sum(total) AS total, sum(ko) AS ko,
           sum(CAST(round(throughput * 1000) AS BIGINT)) AS tp
    FROM summarise_runs WHERE NOT is_total GROUP BY ALL
)
SELECT l.simulation, l.env, l.test_type, l.build_id, l.min, l.max, l.mean,
       l.pct50, l.pct75, l.pct90, l.pct95, l.pct99,
       CAST(s.total AS BIGINT) AS total, CAST(s.ko AS BIGINT) AS ko,
       CAST((2 * 100 * s.tp + 1000) // 2000 AS DOUBLE) / 100 AS throughput,
       CASE WHEN s.total > 0 THEN CAST((2 * 10000 * s.ko + s.total) // (2 * s.total) AS DOUBLE) / 100 END AS error_rate
FROM lat l LEFT JOIN sums s USING (simulation, env, test_type, build_id)
