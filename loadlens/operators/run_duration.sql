-- Run duration in whole seconds from the start of the first request to the last sample.
WITH s AS (
    SELECT * FROM samples WHERE response_time IS NOT NULL
),
bounds AS (
    SELECT simulation, env, test_type, build_id, min(ts) AS first_ts, max(ts) AS last_ts FROM s GROUP BY ALL
),
first_rt AS (
    SELECT s.simulation, s.env, s.test_type, s.build_id, max(s.response_time) AS rt
    FROM s JOIN bounds b USING (simulation, env, test_type, build_id)
    WHERE s.ts = b.first_ts GROUP BY ALL
)
SELECT b.simulation, b.env, b.test_type, b.build_id,
       CAST(floor(epoch_us(b.last_ts) / 1000000) AS BIGINT)
         - (CAST(floor(epoch_us(b.first_ts) / 1000000) AS BIGINT) - CAST(floor(f.rt / 1000) AS BIGINT)) AS duration
FROM bounds b JOIN first_rt f USING (simulation, env, test_type, build_id)
