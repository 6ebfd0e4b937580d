"""Exact integer arithmetic for rounded rates and truncated percentiles.

Rates are ratios of integers. Rounding them through binary floating point
(Spark's ``round`` or ``bround``) gives a different last digit on ties such as
2.675, so every rounded figure is computed in integers and only the final
quotient becomes a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guard added before truncating an interpolated percentile: a value such as
# 950.9999999999999 must truncate to 951 when the exact rank arithmetic says 951.
PERCENTILE_GUARD = 1e-6


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer division rounding down; ``b`` must be positive."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a - F.pmod(a, b), b)


def half_up(num: Column, den: Column | int, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals, as a double.

    Null when ``den`` is zero or null. Inputs are whole numbers.
    """
    den = F.lit(den) if isinstance(den, int) else den
    scale = 10 ** places
    num = num.cast("long")
    den = den.cast("long")
    q = floor_div(num * (2 * scale) + den, den * 2)
    return F.when(den > 0, q.cast("double") / F.lit(float(scale)))


def trunc_pct(q: Column) -> Column:
    """Truncate an interpolated percentile to a whole millisecond."""
    return F.floor(q + F.lit(PERCENTILE_GUARD)).cast("long")


def trunc_toward_zero(x: Column) -> Column:
    """Python's ``int()`` of a number: drop the fraction toward zero."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long")


def whole_number(text: Column) -> Column:
    """Stored text such as ``'12'`` as a long; anything not an integer is null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
