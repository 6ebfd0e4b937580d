-- Result-file lines parsed into typed top-level samples.
WITH split AS (
    SELECT line_id, simulation, env, test_type, build_id, lg_id, file_name, line_no,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
                          lambda f: CASE WHEN starts_with(f, '"')
                                    THEN replace(substring(f, 2, length(f) - CASE WHEN length(f) >= 2 AND ends_with(f, '"')
                                                                                  THEN 2 ELSE 1 END), '""', '"')
                                    ELSE f END) AS f
    FROM jtl_lines WHERE length(line) > 0
),
kinds AS (
    SELECT *,
           CASE WHEN f[3] = 'label' THEN 'header'
                WHEN coalesce(regexp_matches(f[3], '-[0-9]+$'), false) THEN 'sub_sample'
                WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false) THEN 'timeStamp'
                WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+'), false) THEN 'elapsed'
                ELSE 'sample' END AS kind
    FROM split
)
SELECT line_id, simulation, env, test_type, build_id, lg_id,
       make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS ts, CAST(f[2] AS BIGINT) AS elapsed,
       f[3] AS label, f[4] AS response_code, coalesce(f[8] = 'true', false) AS success, f[14] AS url
FROM kinds WHERE kind = 'sample'
