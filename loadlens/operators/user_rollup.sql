-- Highest active user count per generator and 1 s bucket.
SELECT simulation, env, test_type, build_id, lg_id, '1s' AS grain,
       make_timestamp(CAST((epoch_us(ts) // 1000000 + 1) * 1000000 AS BIGINT)) AS bucket_end, max(active) AS active
FROM user_samples WHERE active IS NOT NULL
GROUP BY ALL
