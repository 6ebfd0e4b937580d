-- Result-file duration with the start found by a fold in file order.
-- uses: ingest_result_files
WITH RECURSIVE ordered AS (
    SELECT i.simulation, i.env, i.test_type, i.build_id, epoch_ms(i.ts) AS t, i.elapsed,
           row_number() OVER (PARTITION BY i.simulation, i.env, i.test_type, i.build_id ORDER BY j.file_name, j.line_no) AS rn
    FROM ingest_result_files i JOIN jtl_lines j USING (line_id)
),
fold AS (
    SELECT simulation, env, test_type, build_id, rn, t - elapsed AS start FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.simulation, o.env, o.test_type, o.build_id, o.rn,
           CASE WHEN f.start > o.t THEN o.t - o.elapsed ELSE f.start END
    FROM fold f JOIN ordered o
      ON o.simulation = f.simulation AND o.env = f.env AND o.test_type = f.test_type AND o.build_id = f.build_id
     AND o.rn = f.rn + 1
),
last AS (
    SELECT simulation, env, test_type, build_id, arg_max(start, rn) AS start FROM fold GROUP BY ALL
),
ends AS (
    SELECT simulation, env, test_type, build_id, max(t) AS end_t FROM ordered GROUP BY ALL
)
SELECT e.simulation, e.env, e.test_type, e.build_id, CAST((e.end_t - l.start) // 1000 AS BIGINT) AS duration
FROM ends e JOIN last l USING (simulation, env, test_type, build_id)
