-- Error messages and responses with escaped entities decoded.
-- uses: ingest_error_logs
SELECT line_id, simulation, env, test_type, build_id,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(error_message,
           '&#39;', ''''), '&#47;', '/'), '&quot;', '"'), '%3A', ':'), '%2F', '/'), '%2E', '.'),
           '&amp;', '&'), '&gt;', '>'), '%7C', '|'), '&lt;', '<'), '"', '\"') AS message_decoded,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(response,
           '&#39;', ''''), '&#47;', '/'), '&quot;', '"'), '%3A', ':'), '%2F', '/'), '%2E', '.'),
           '&amp;', '&'), '&gt;', '>'), '%7C', '|'), '&lt;', '<'), '"', '\"') AS response_decoded
FROM ingest_error_logs
