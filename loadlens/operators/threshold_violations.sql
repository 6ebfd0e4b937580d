-- SLA checks that did not pass.
-- uses: rule_results
SELECT simulation, env, test_type, build_id, request_name, method, is_total, rule_id, target, metric, red, color
FROM rule_results WHERE color <> 'green'
