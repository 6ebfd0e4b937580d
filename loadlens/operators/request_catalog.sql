-- Distinct requests with their methods per run.
SELECT DISTINCT simulation, env, test_type, build_id, request_name, method FROM samples
