-- Share of each run's summary rows that regressed against the baseline.
-- uses: summarise_runs, baseline_regressions
WITH rows AS (
    SELECT simulation, env, test_type, build_id, count(*) AS n FROM summarise_runs GROUP BY ALL
),
found AS (
    SELECT simulation, env, test_type, build_id, count(*) AS k FROM baseline_regressions GROUP BY ALL
)
SELECT r.simulation, r.env, r.test_type, r.build_id, CAST(coalesce(f.k, 0) AS BIGINT) AS regressions,
       CAST(r.n AS BIGINT) AS rows,
       CAST((2 * 10000 * coalesce(f.k, 0) + r.n) // (2 * r.n) AS DOUBLE) / 100 AS degradation_rate
FROM rows r LEFT JOIN found f USING (simulation, env, test_type, build_id)
