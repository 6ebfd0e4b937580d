-- Live rollups at all six grains once the stream has drained: the batch rollups.
-- uses: multi_grain_rollup
SELECT * FROM multi_grain_rollup
