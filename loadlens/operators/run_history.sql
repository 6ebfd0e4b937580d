-- Newest five builds of each comparable group of stored runs, with all their rows.
WITH rows AS (
    SELECT * FROM summaries WHERE NOT contains(build_id, 'audit_' || simulation || '_')
),
builds AS (
    SELECT simulation, test_type, users, build_id, max(ts) AS build_ts FROM rows GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY simulation, test_type, users ORDER BY build_ts DESC, build_id) AS build_rank
    FROM builds
)
SELECT r.simulation, r.test_type, r.users, r.build_id, CAST(k.build_rank AS BIGINT) AS build_rank, r.env, r.ts,
       r.request_name, r.method, r.total, r.ko, r.throughput, r.pct95
FROM rows r JOIN ranked k USING (simulation, test_type, users, build_id)
WHERE k.build_rank <= 5
