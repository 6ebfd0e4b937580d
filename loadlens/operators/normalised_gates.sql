-- Quality gates of both forms as three check flags and three limits.
SELECT gate_id, simulation, env,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.check_error_rate, false)
            ELSE error_rate IS NOT NULL AND error_rate <> -1 END AS check_functional_errors,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.baseline_checked, false)
            ELSE degradation_rate IS NOT NULL AND degradation_rate <> -1 END AS check_performance_degradation,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.sla_checked, false)
            ELSE missed_thresholds IS NOT NULL AND missed_thresholds <> -1 END AS check_missed_thresholds,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.failed_requests_pct, 20.0) ELSE error_rate END AS error_rate_limit,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.failed_requests_pct, 20.0) ELSE degradation_rate END AS degradation_limit,
       CASE WHEN quality_gate IS NOT NULL THEN coalesce(quality_gate.failed_requests_pct, 20.0) ELSE missed_thresholds END AS missed_limit,
       coalesce(delete_raw, false) AS delete_raw
FROM gates
