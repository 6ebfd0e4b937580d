"""Generator error logs: tab-separated lines of nine labelled fields.

Lines are split at every tab rather than read with the CSV reader, which
would flag short and long rows as corrupt and turn empty fields into nulls.
A missing field reads ``not_found``; fields after the ninth are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import RUN

# Field names in line order, each with the label that starts it in the log.
ERROR_FIELDS = [
    ("error_key", "Error key: "),
    ("request_name", "Request name: "),
    ("method", "Method: "),
    ("response_code", "Response code: "),
    ("url", "URL: "),
    ("error_message", "Error message: "),
    ("params", "Request params: "),
    ("headers", "Headers: "),
    ("response", "Response body: "),
]
MISSING = "not_found"
INGESTED_COLUMNS = ["line_id"] + RUN + ["lg_id"] + [name for name, _ in ERROR_FIELDS]


def parse_error_lines(error_lines: DataFrame) -> DataFrame:
    """One row per non-empty line: the nine fields with every occurrence of
    their own label removed (nothing trimmed, unquoted or case-folded), plus
    ``file_name`` and ``line_no`` for log order."""
    parts = F.split(F.col("line"), "\t", -1)
    fields = [
        F.replace(F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit(MISSING)), F.lit(label), F.lit("")).alias(name)
        for i, (name, label) in enumerate(ERROR_FIELDS, start=1)
    ]
    return error_lines.where(F.length("line") > 0).select("line_id", *RUN, "lg_id", "file_name", "line_no", *fields)


def ingest_error_logs(error_lines: DataFrame) -> DataFrame:
    return parse_error_lines(error_lines).select(*INGESTED_COLUMNS)
