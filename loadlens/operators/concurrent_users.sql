-- Sum over generators of each one's highest configured user count.
WITH peaks AS (
    SELECT simulation, env, test_type, build_id, lg_id, max(user_count) AS peak FROM user_samples GROUP BY ALL
)
SELECT simulation, env, test_type, build_id, CAST(coalesce(sum(peak), 0) AS BIGINT) AS users FROM peaks GROUP BY ALL
