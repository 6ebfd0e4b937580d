-- Quality-gate and SLA test cases for a CI report.
-- uses: gate_checks, rule_results
SELECT simulation, env, test_type, build_id, 'Quality gate ' AS suite, 'Quality gate' AS name,
       CASE WHEN status = 'Failed' THEN type ELSE type || ': ' || message END AS stdout,
       CAST(NULL AS VARCHAR) AS stderr,
       CASE WHEN status = 'Failed' THEN message END AS failure
FROM gate_checks
UNION ALL
SELECT simulation, env, test_type, build_id, 'Additional info ', 'Threshold for ' || request_name || ', target - ' || target,
       'Value: ' || m || ' ' || u || '. Threshold value: ' || r || ' ' || u,
       CAST(NULL AS VARCHAR),
       CASE WHEN color <> 'green' THEN target || ' for ' || request_name || ' exceeded ' || color || ' threshold of '
            || r || ' ' || u || '. Test result - ' || m || ' ' || u END
FROM (
    SELECT *,
           CASE target WHEN 'response_time' THEN 'ms' WHEN 'throughput' THEN 'req/s' WHEN 'error_rate' THEN '%' ELSE 'None' END AS u,
           CASE WHEN metric IS NULL THEN 'None'
                WHEN target = 'response_time' AND (aggregation IN ('min', 'max', 'pct50', 'pct75', 'pct90', 'pct95', 'pct99')
                                                   OR is_total IS NULL)
                     THEN CAST(CAST(trunc(metric) AS BIGINT) AS VARCHAR)
                ELSE CAST(metric AS VARCHAR) END AS m,
           coalesce(CAST(red AS VARCHAR), 'None') AS r
    FROM rule_results
)
