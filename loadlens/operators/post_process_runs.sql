-- Post-processing result per run: the final status with its headline figures.
-- uses: run_status
SELECT * FROM run_status
