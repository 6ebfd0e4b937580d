-- SLA rules of both shapes with a failing limit and an optional warning limit.
SELECT rule_id, simulation, env, scope, target, aggregation, comparison, coalesce(value, red) AS red, yellow
FROM sla_rules
