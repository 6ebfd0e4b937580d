-- Request rollups at all six grains from raw samples.
WITH grains(grain, g) AS (
    VALUES ('1s', 1), ('5s', 5), ('30s', 30), ('1m', 60), ('5m', 300), ('10m', 600)
),
s AS (
    SELECT simulation, env, test_type, build_id, lg_id, request_name, method,
           CASE WHEN status = 'OK' THEN 'OK' ELSE 'KO' END AS status,
           coalesce(response_time, 0) AS latency, status_code, epoch_us(ts) AS us
    FROM samples
)
SELECT simulation, env, test_type, build_id, lg_id, grain,
       make_timestamp(CAST((us // (g * 1000000) + 1) * g * 1000000 AS BIGINT)) AS bucket_end,
       request_name, method,
       CASE WHEN method = 'TRANSACTION' THEN 'TRANSACTION' ELSE 'REQUEST' END AS sampler_type,
       status, count(*) AS total,
       count(*) FILTER (WHERE left(status_code, 1) = '1') AS s1xx,
       count(*) FILTER (WHERE left(status_code, 1) = '2') AS s2xx,
       count(*) FILTER (WHERE left(status_code, 1) = '3') AS s3xx,
       count(*) FILTER (WHERE left(status_code, 1) = '4') AS s4xx,
       count(*) FILTER (WHERE left(status_code, 1) = '5') AS s5xx,
       count(*) FILTER (WHERE status_code IS NULL OR left(status_code, 1) NOT IN ('1', '2', '3', '4', '5')) AS s_other,
       min(latency) AS min, max(latency) AS max,
       CAST(floor(quantile_cont(latency, 0.5) + 1e-6) AS BIGINT) AS median,
       CAST(floor(quantile_cont(latency, 0.9) + 1e-6) AS BIGINT) AS pct90,
       CAST(floor(quantile_cont(latency, 0.95) + 1e-6) AS BIGINT) AS pct95,
       CAST(floor(quantile_cont(latency, 0.99) + 1e-6) AS BIGINT) AS pct99
FROM s CROSS JOIN grains
GROUP BY ALL
