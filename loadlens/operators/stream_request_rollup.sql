-- Live rollups at 1s, 5s and 30s once the stream has drained.
-- uses: multi_grain_rollup
SELECT * FROM multi_grain_rollup WHERE grain IN ('1s', '5s', '30s')
