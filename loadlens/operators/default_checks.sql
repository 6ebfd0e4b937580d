-- Result files checked against default limits: throughput 10, error rate 5, p95 500 ms.
-- uses: jtl_summary, jtl_totals
SELECT simulation, env, test_type, build_id, 'throughput' AS target, 'all' AS scope, throughput AS value,
       CAST(10 AS BIGINT) AS threshold, 'req/s' AS metric,
       CASE WHEN throughput IS NULL OR throughput < 10 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM jtl_totals
UNION ALL
SELECT simulation, env, test_type, build_id, 'error_rate', 'all', error_rate, CAST(5 AS BIGINT), '%',
       CASE WHEN error_rate > 5 THEN 'FAILED' ELSE 'PASSED' END
FROM jtl_totals
UNION ALL
SELECT simulation, env, test_type, build_id, 'response_time', label, CAST(p95 AS DOUBLE), CAST(500 AS BIGINT), 'ms',
       CASE WHEN p95 > 500 THEN 'FAILED' ELSE 'PASSED' END
FROM jtl_summary
