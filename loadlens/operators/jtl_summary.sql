-- Successful and failed samples and the truncated 95th percentile per run and label.
-- uses: ingest_result_files
SELECT simulation, env, test_type, build_id, label,
       count(*) FILTER (WHERE success) AS ok, count(*) FILTER (WHERE NOT success) AS ko,
       CAST(floor(quantile_cont(elapsed, 0.95) + 1e-6) AS BIGINT) AS p95
FROM ingest_result_files GROUP BY ALL
