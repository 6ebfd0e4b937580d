-- Result-file test cases: one per label and one per default check.
-- uses: jtl_summary, default_checks
SELECT simulation, env, test_type, build_id, 'Functional errors ' AS suite, label AS name,
       CASE WHEN ko > 0 THEN 'PASSED: ' || ok || '. FAILED: ' || ko ELSE 'PASSED: ' || ok END AS stdout,
       'FAILED: ' || ko AS stderr,
       CASE WHEN ko > 0 THEN 'Request failed ' || ko || ' times' END AS failure
FROM jtl_summary
UNION ALL
SELECT simulation, env, test_type, build_id, 'Thresholds ', 'Threshold for ' || scope || ', target - ' || target,
       'Value: ' || v || ' ' || metric || '. Threshold value: ' || threshold || ' ' || metric,
       CAST(NULL AS VARCHAR),
       CASE WHEN status = 'FAILED' THEN target || ' for ' || scope || ' exceeded threshold of ' || threshold || ' '
            || metric || '. Test result - ' || v || ' ' || metric END
FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'None'
                   WHEN target = 'response_time' THEN CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR)
                   ELSE CAST(value AS VARCHAR) END AS v
    FROM default_checks
)
