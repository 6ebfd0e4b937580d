-- Regressions matching requests by name and method.
-- uses: baseline_regressions
SELECT * FROM baseline_regressions WHERE method = baseline_method
