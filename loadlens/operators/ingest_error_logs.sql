-- Error-log lines split into nine fields with their labels removed.
WITH parts AS (
    SELECT line_id, simulation, env, test_type, build_id, lg_id, string_split(line, chr(9)) AS f
    FROM error_lines WHERE length(line) > 0
)
SELECT line_id, simulation, env, test_type, build_id, lg_id,
       replace(coalesce(f[1], 'not_found'), 'Error key: ', '') AS error_key,
       replace(coalesce(f[2], 'not_found'), 'Request name: ', '') AS request_name,
       replace(coalesce(f[3], 'not_found'), 'Method: ', '') AS method,
       replace(coalesce(f[4], 'not_found'), 'Response code: ', '') AS response_code,
       replace(coalesce(f[5], 'not_found'), 'URL: ', '') AS url,
       replace(coalesce(f[6], 'not_found'), 'Error message: ', '') AS error_message,
       replace(coalesce(f[7], 'not_found'), 'Request params: ', '') AS params,
       replace(coalesce(f[8], 'not_found'), 'Headers: ', '') AS headers,
       replace(coalesce(f[9], 'not_found'), 'Response body: ', '') AS response
FROM parts
