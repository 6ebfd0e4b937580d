-- Every applicable SLA rule checked against summary rows and whole-run figures.
-- uses: summarise_runs, run_aggregate, normalised_rules
WITH named AS (
    SELECT * FROM normalised_rules WHERE scope NOT IN ('all', 'every')
),
per_row AS (
    SELECT s.*, r.rule_id, r.scope, r.target, r.aggregation, r.comparison, r.red, r.yellow
    FROM summarise_runs s
    JOIN named r ON s.simulation = r.simulation AND s.env = r.env AND s.request_name = r.scope
    WHERE NOT s.is_total
    UNION ALL
    SELECT s.*, r.rule_id, r.scope, r.target, r.aggregation, r.comparison, r.red, r.yellow
    FROM summarise_runs s
    JOIN normalised_rules r ON s.simulation = r.simulation AND s.env = r.env AND r.scope = 'every'
    WHERE NOT EXISTS (
        SELECT 1 FROM named n
        WHERE n.simulation = s.simulation AND n.env = s.env AND n.scope = s.request_name AND n.target = r.target
    )
),
row_metrics AS (
    SELECT simulation, env, test_type, build_id, request_name, method, is_total, rule_id, scope, target,
           aggregation, comparison, red, yellow,
           CASE WHEN target = 'response_time' THEN
                    CASE aggregation WHEN 'avg' THEN mean WHEN 'min' THEN min WHEN 'max' THEN max
                         WHEN 'pct50' THEN pct50 WHEN 'pct75' THEN pct75 WHEN 'pct90' THEN pct90
                         WHEN 'pct95' THEN pct95 WHEN 'pct99' THEN pct99 END
                WHEN target = 'throughput' THEN throughput
                ELSE CASE WHEN total > 0 THEN CAST((2 * 10000 * ko + total) // (2 * total) AS DOUBLE) / 100 END
           END AS metric
    FROM per_row
),
run_metrics AS (
    SELECT a.simulation, a.env, a.test_type, a.build_id, 'all' AS request_name, CAST(NULL AS VARCHAR) AS method,
           CAST(NULL AS BOOLEAN) AS is_total, r.rule_id, r.scope, r.target, r.aggregation, r.comparison, r.red, r.yellow,
           CASE WHEN r.target = 'response_time' THEN
                    CASE r.aggregation WHEN 'avg' THEN a.mean WHEN 'min' THEN a.min WHEN 'max' THEN a.max
                         WHEN 'pct50' THEN a.pct50 WHEN 'pct75' THEN a.pct75 WHEN 'pct90' THEN a.pct90
                         WHEN 'pct95' THEN a.pct95 WHEN 'pct99' THEN a.pct99 END
                WHEN r.target = 'throughput' THEN a.throughput
                ELSE a.error_rate
           END AS metric
    FROM run_aggregate a
    JOIN normalised_rules r ON a.simulation = r.simulation AND a.env = r.env AND r.scope = 'all'
),
checks AS (
    SELECT * FROM row_metrics UNION ALL SELECT * FROM run_metrics
)
SELECT simulation, env, test_type, build_id, request_name, method, is_total, rule_id, scope, target, aggregation,
       CAST(metric AS DOUBLE) AS metric, red, yellow,
       CASE WHEN metric IS NULL OR red IS NULL OR comparison NOT IN ('gte', 'lte', 'gt', 'lt', 'eq') THEN 'invalid'
            WHEN (comparison = 'gte' AND metric >= red) OR (comparison = 'lte' AND metric <= red)
              OR (comparison = 'gt' AND metric > red) OR (comparison = 'lt' AND metric < red)
              OR (comparison = 'eq' AND metric = red) THEN 'red'
            WHEN yellow IS NOT NULL AND ((comparison = 'gte' AND metric >= yellow) OR (comparison = 'lte' AND metric <= yellow)
              OR (comparison = 'gt' AND metric > yellow) OR (comparison = 'lt' AND metric < yellow)
              OR (comparison = 'eq' AND metric = yellow)) THEN 'yellow'
            ELSE 'green'
       END AS color
FROM checks
