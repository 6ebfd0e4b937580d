"""Declared schemas of every input table; nothing is inferred on read."""

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_RUN_FIELDS = [("simulation", S), ("env", S), ("test_type", S), ("build_id", S)]

SAMPLES = _struct(
    *_RUN_FIELDS, ("lg_id", S), ("ts", TS), ("request_name", S), ("method", S),
    ("status", S), ("status_code", S), ("response_time", L),
)

USER_SAMPLES = _struct(*_RUN_FIELDS, ("lg_id", S), ("ts", TS), ("active", L), ("user_count", L))

JTL_LINES = _struct(
    ("line_id", L), *_RUN_FIELDS, ("lg_id", S), ("file_name", S), ("line_no", L), ("line", S),
)

ERROR_LINES = JTL_LINES

SUMMARIES = _struct(
    *_RUN_FIELDS, ("users", S), ("duration", S), ("ts", TS), ("request_name", S), ("method", S),
    ("throughput", D), ("total", L), ("ok", L), ("ko", L), ("s1xx", L), ("s2xx", L), ("s3xx", L),
    ("s4xx", L), ("s5xx", L), ("s_other", L), ("min", D), ("max", D), ("mean", D),
    ("pct50", L), ("pct75", L), ("pct90", L), ("pct95", L), ("pct99", L),
)

BASELINES = SUMMARIES

SLA_RULES = _struct(
    ("rule_id", L), ("simulation", S), ("env", S), ("scope", S), ("target", S),
    ("aggregation", S), ("comparison", S), ("value", D), ("yellow", D), ("red", D),
)

QUALITY_GATE = _struct(
    ("check_error_rate", B), ("baseline_checked", B), ("sla_checked", B), ("failed_requests_pct", D),
)

GATES = _struct(
    ("gate_id", L), ("simulation", S), ("env", S), ("error_rate", D), ("degradation_rate", D),
    ("missed_thresholds", D), ("quality_gate", QUALITY_GATE), ("delete_raw", B),
)

CHANNELS = _struct(
    ("channel_id", L), ("simulation", S), ("env", S), ("kind", S), ("dialect", S), ("policy", S),
    ("priority", S), ("check_functional_errors", B), ("check_performance_degradation", B),
    ("check_missed_thresholds", B), ("degradation_limit", D), ("missed_limit", D),
    ("extra_labels", S), ("recipients", T.ArrayType(S)),
)

FILED_ISSUES = _struct(
    ("issue_id", L), ("channel", S), ("issue_hash", S), ("title", S), ("description", S),
    ("state", S), ("labels", T.ArrayType(S)), ("created_at", TS),
)

COUNTED_ERRORS = _struct(
    ("entry_id", L), *_RUN_FIELDS, ("error_key", S), ("request_name", S), ("method", S), ("headers", S), ("error_count", L),
    ("response_code", S), ("url", S), ("request_params", S), ("response_body", S), ("error_message", S),
)

TABLES = {
    "samples": SAMPLES,
    "user_samples": USER_SAMPLES,
    "jtl_lines": JTL_LINES,
    "error_lines": ERROR_LINES,
    "counted_errors": COUNTED_ERRORS,
    "summaries": SUMMARIES,
    "baselines": BASELINES,
    "sla_rules": SLA_RULES,
    "gates": GATES,
    "channels": CHANNELS,
    "filed_issues": FILED_ISSUES,
}
