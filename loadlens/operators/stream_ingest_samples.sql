-- The landed raw table equals the samples as a bag.
SELECT simulation, env, test_type, build_id, lg_id, ts, request_name, method, status, status_code, response_time
FROM samples
