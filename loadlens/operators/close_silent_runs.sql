-- Runs whose latest sample is at least ten minutes older than the newest of all, with their figures.
-- uses: summarise_runs
SELECT r.*, s.total, s.ko, s.mean, s.pct95
FROM (SELECT simulation, env, test_type, build_id, min(ts) AS started, max(ts) AS ended FROM samples GROUP BY ALL) r
JOIN summarise_runs s USING (simulation, env, test_type, build_id)
WHERE s.is_total AND r.ended <= (SELECT max(ts) FROM samples) - INTERVAL 10 MINUTES
