"""JMeter result files (CSV) read as lines and parsed with Spark expressions.

Lines are split as CSV (comma separator, double-quote quoting with doubled
quotes inside) by one regular expression, so short, long and cut lines all
parse without the whole-file reader's corrupt-record handling. Columns bind
by position: timeStamp, elapsed, label, responseCode, responseMessage,
threadName, dataType, success, failureMessage, bytes, sentBytes, grpThreads,
allThreads, URL, Latency, IdleTime, Connect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import RUN

# One CSV field: a comma, then a quoted field (doubled quotes inside) or
# unquoted text up to the next comma. The line gets a leading comma so every
# match is non-empty (an empty match would make the matcher skip a character).
# The quantifiers never give back what they took, so a field may have any length.
# A quote that a cut line leaves open runs to its end.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)|[^,]*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_SUB_SAMPLE = r"-[0-9]+$"
MAX_MILLIS = (2**63 - 1) // 1000  # timestamps count microseconds

INGESTED_COLUMNS = ["line_id"] + RUN + ["lg_id", "ts", "elapsed", "label", "response_code", "success", "url"]
REJECT_COLUMNS = ["line_id"] + RUN + ["lg_id", "file_name", "line_no", "reason", "line"]


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        closed = f.endswith('"') & (F.length(f) >= 2)
        inside = F.substring(f, 2, F.length(f) - F.when(closed, 2).otherwise(1))
        return F.when(f.startswith('"'), F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _in_range(field: Column) -> Column:
    """An integer that still fits a timestamp when read as milliseconds."""
    value = F.when(field.rlike(_INTEGER), field.try_cast("long"))
    return F.coalesce(value.between(-MAX_MILLIS, MAX_MILLIS), F.lit(False))


def classify_lines(jtl_lines: DataFrame) -> DataFrame:
    """Every non-empty line with its fields and a ``kind``: ``header``,
    ``sub_sample``, ``reject_timeStamp``, ``reject_elapsed`` or ``sample``."""
    return _with_kind(jtl_lines.where(F.length("line") > 0))


def _with_kind(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    kind = (
        F.when(field(3) == F.lit("label"), F.lit("header"))
        .when(F.coalesce(field(3).rlike(_SUB_SAMPLE), F.lit(False)), F.lit("sub_sample"))
        .when(~_in_range(field(1)), F.lit("reject_timeStamp"))
        .when(~_in_range(field(2)), F.lit("reject_elapsed"))
        .otherwise(F.lit("sample"))
    )
    return lines.withColumn("fields", split_csv_line(F.col("line"))).withColumn("kind", kind)


def file_progress(lines: DataFrame) -> DataFrame:
    """Per file: all its lines, its samples, failed samples and rejected lines, and the time of
    its latest sample. Counts of several pieces of a file add up."""
    sample = F.col("kind") == "sample"
    failed = sample & ~(F.try_element_at("fields", F.lit(8)).eqNullSafe("true"))
    ts = F.timestamp_millis(F.try_element_at("fields", F.lit(1)).try_cast("long"))
    return _with_kind(lines).groupBy(*RUN, "lg_id", "file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(sample).alias("samples"),
        F.count_if(failed).alias("failed"),
        F.count_if((F.length("line") > 0) & F.col("kind").startswith("reject_")).alias("rejected"),
        F.max(F.when(sample, ts)).alias("last_ts"),
    )


def parse_result_lines(jtl_lines: DataFrame) -> DataFrame:
    """Typed top-level samples with their file position (``file_name``,
    ``line_no``) kept for order-dependent figures."""
    fields = F.col("fields")

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    return classify_lines(jtl_lines).where(F.col("kind") == "sample").select(
        "line_id", *RUN, "lg_id", "file_name", "line_no",
        field(1).try_cast("long").alias("ts_ms"),
        F.timestamp_millis(field(1).try_cast("long")).alias("ts"),
        field(2).try_cast("long").alias("elapsed"),
        field(3).alias("label"),
        field(4).alias("response_code"),
        F.coalesce(field(8) == F.lit("true"), F.lit(False)).alias("success"),
        field(14).alias("url"),
    )


def ingest_result_files(jtl_lines: DataFrame) -> DataFrame:
    """Parsed samples without headers, sub-samples or rejected lines."""
    return parse_result_lines(jtl_lines).select(*INGESTED_COLUMNS)


def rejected_lines(jtl_lines: DataFrame) -> DataFrame:
    """Lines that are not empty, a header or a sub-sample and whose first or
    second field is missing, not an integer or out of range, with the failing field."""
    rejects = classify_lines(jtl_lines).where(F.col("kind").startswith("reject_"))
    return rejects.select(
        "line_id", *RUN, "lg_id", "file_name", "line_no",
        F.regexp_replace(F.col("kind"), "^reject_", "").alias("reason"), "line",
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per file."""
    return rejects.groupBy(*RUN, "lg_id", "file_name").agg(F.count(F.lit(1)).alias("rejected"))
