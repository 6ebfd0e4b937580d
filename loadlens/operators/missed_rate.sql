-- Number of SLA checks per run and the percentage that did not pass.
-- uses: summarise_runs, rule_results
WITH runs AS (
    SELECT DISTINCT simulation, env, test_type, build_id FROM summarise_runs
),
counts AS (
    SELECT simulation, env, test_type, build_id, count(*) AS checks, count(*) FILTER (WHERE color <> 'green') AS missed
    FROM rule_results GROUP BY ALL
)
SELECT r.simulation, r.env, r.test_type, r.build_id, CAST(coalesce(c.checks, 0) AS BIGINT) AS checks,
       CAST(coalesce(c.missed, 0) AS BIGINT) AS missed,
       CASE WHEN coalesce(c.checks, 0) = 0 THEN 0.0
            ELSE CAST((2 * 10000 * c.missed + c.checks) // (2 * c.checks) AS DOUBLE) / 100 END AS missed_rate
FROM runs r LEFT JOIN counts c USING (simulation, env, test_type, build_id)
