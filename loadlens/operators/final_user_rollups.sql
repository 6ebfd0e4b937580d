-- Highest active count per run, generator and bucket at all six grains.
WITH grains(grain, g) AS (
    VALUES ('1s', 1), ('5s', 5), ('30s', 30), ('1m', 60), ('5m', 300), ('10m', 600)
)
SELECT simulation, env, test_type, build_id, lg_id, grain,
       make_timestamp(CAST((epoch_us(ts) // (g * 1000000) + 1) * g * 1000000 AS BIGINT)) AS bucket_end,
       max(active) AS active
FROM user_samples, grains WHERE active IS NOT NULL GROUP BY ALL
