-- Final rollups of every finished run (all runs in samples) at all six grains.
-- uses: multi_grain_rollup
SELECT * FROM multi_grain_rollup
