-- Errors that are new, back, still there or gone in each run, against the runs before it.
-- uses: error_groups
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY simulation, env ORDER BY started, build_id, test_type) AS place
    FROM (
        SELECT simulation, env, test_type, build_id, min(ts) AS started FROM samples
        WHERE NOT contains(build_id, 'audit_' || simulation || '_') GROUP BY ALL
    )
),
seen AS (
    SELECT simulation, env, place, build_id, error_key, sum(error_count) AS n
    FROM error_groups JOIN runs USING (simulation, env, test_type, build_id) GROUP BY ALL
),
either AS (
    SELECT DISTINCT simulation, env, error_key, place + later AS place FROM seen, (VALUES (0), (1)) AS step(later)
)
SELECT r.simulation, r.env, r.test_type, r.build_id, e.error_key,
       CASE WHEN now.n IS NULL THEN 'gone' WHEN before.n IS NOT NULL THEN 'known'
            WHEN (SELECT min(place) FROM seen s WHERE (s.simulation, s.env, s.error_key) = (e.simulation, e.env, e.error_key)) < e.place
            THEN 'returned' ELSE 'new' END AS state,
       coalesce(now.n, 0)::BIGINT AS error_count, coalesce(before.n, 0)::BIGINT AS previous_count, p.build_id AS previous_build_id,
       (SELECT arg_min(build_id, place) FROM seen s WHERE (s.simulation, s.env, s.error_key) = (e.simulation, e.env, e.error_key)) AS first_build_id
FROM either e
JOIN runs r ON (r.simulation, r.env, r.place) = (e.simulation, e.env, e.place)
JOIN runs p ON (p.simulation, p.env, p.place) = (e.simulation, e.env, e.place - 1)
LEFT JOIN seen now ON (now.simulation, now.env, now.error_key, now.place) = (e.simulation, e.env, e.error_key, e.place)
LEFT JOIN seen before ON (before.simulation, before.env, before.error_key, before.place) = (e.simulation, e.env, e.error_key, e.place - 1)
