-- Rows and failures per request in each generator's result file and among its stored samples.
-- uses: ingest_result_files
WITH both_sides AS (
    SELECT simulation, env, test_type, build_id, lg_id, label AS request_name, 1 AS in_file, NOT success AS failed
    FROM ingest_result_files
    UNION ALL
    SELECT simulation, env, test_type, build_id, lg_id, request_name, 0, status IS DISTINCT FROM 'OK'
    FROM samples SEMI JOIN ingest_result_files USING (simulation, env, test_type, build_id, lg_id)
)
SELECT simulation, env, test_type, build_id, lg_id, request_name,
       count(*) FILTER (WHERE in_file = 1) AS file_rows, count(*) FILTER (WHERE in_file = 0) AS stored_rows,
       count(*) FILTER (WHERE in_file = 1 AND failed) AS file_failed,
       count(*) FILTER (WHERE in_file = 0 AND failed) AS stored_failed,
       CAST(sum(2 * in_file - 1) AS BIGINT) AS missing
FROM both_sides GROUP BY ALL
