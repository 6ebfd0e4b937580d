-- Request rollup at the 1 s grain.
-- uses: multi_grain_rollup
SELECT * FROM multi_grain_rollup WHERE grain = '1s'
