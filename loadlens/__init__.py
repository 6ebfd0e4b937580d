"""loadlens: load-test analytics as Spark DataFrame jobs.

Turns raw request samples, user gauges, JMeter result files and generator
error logs of any number of test runs into run summaries, multi-resolution
time rollups (batch and Structured Streaming), baseline comparisons, SLA and
quality-gate verdicts, grouped errors and de-duplicated findings.

Every operator takes DataFrames holding many runs and returns a DataFrame
keyed by run; a run is ``(simulation, env, test_type, build_id)``.
"""

RUN = ["simulation", "env", "test_type", "build_id"]

__all__ = ["RUN"]
