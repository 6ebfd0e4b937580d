-- Error groups per generator: row count and the first row's request details.
-- uses: ingest_error_logs
WITH rows AS (
    SELECT i.*, e.file_name, e.line_no FROM ingest_error_logs i JOIN error_lines e USING (line_id)
)
SELECT simulation, env, test_type, build_id, lg_id, error_key,
       arg_min(request_name, (file_name, line_no)) AS request_name,
       arg_min(method, (file_name, line_no)) AS method,
       arg_min(headers, (file_name, line_no)) AS headers,
       arg_min(response_code, (file_name, line_no)) AS response_code,
       arg_min(url, (file_name, line_no)) AS url,
       count(*) AS error_count
FROM rows GROUP BY ALL
