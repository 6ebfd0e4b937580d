"""Outcome and status-code classification.

Two families coexist and both are kept on purpose:

* summaries count only the literal ``OK``/``KO`` statuses and put a code in
  class *d* when it starts with the digit *d*; "other" holds codes with no
  digit 1-5 anywhere, so a code such as ``603`` lands in no class at all;
* rollups treat every status that is not exactly ``OK`` as ``KO`` and put
  any code whose first character is not 1-5 into "other".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_CLASSES = ["s1xx", "s2xx", "s3xx", "s4xx", "s5xx"]


def rollup_outcome(status: Column) -> Column:
    """``OK`` only for the exact text ``OK``; anything else, null included, is ``KO``."""
    return F.when(status == F.lit("OK"), F.lit("OK")).otherwise(F.lit("KO"))


def rollup_code_class(code: Column) -> Column:
    """1-5 for a code whose first character is that digit, else 0 ("other")."""
    first = F.substring(code, 1, 1)
    return F.when(first.isin("1", "2", "3", "4", "5"), first.cast("int")).otherwise(F.lit(0))


def summary_code_class(code: Column) -> Column:
    """1-5 when the code starts with that digit; 0 when it holds no digit 1-5
    (null and empty included); -1 when it belongs to no class (``603``)."""
    return (
        F.when(code.rlike("^[1-5]"), F.substring(code, 1, 1).cast("int"))
        .when(code.isNull() | ~code.rlike("[1-5]"), F.lit(0))
        .otherwise(F.lit(-1))
    )


def sampler_type(method: Column) -> Column:
    return F.when(method == F.lit("TRANSACTION"), F.lit("TRANSACTION")).otherwise(F.lit("REQUEST"))


def class_counts(code_class: Column, weight: Column | None = None) -> list[Column]:
    """``s1xx``..``s5xx`` and ``s_other`` counts from a code class column."""
    w = weight if weight is not None else F.lit(1)
    cols = [
        F.coalesce(F.sum(F.when(code_class == i, w)), F.lit(0)).cast("long").alias(name)
        for i, name in enumerate(STATUS_CLASSES, start=1)
    ]
    cols.append(F.coalesce(F.sum(F.when(code_class == 0, w)), F.lit(0)).cast("long").alias("s_other"))
    return cols
