"""Text expressions: Python-compatible list and number notation, entity
decoding, units and hashing, all built from Spark's string functions.

Issue fingerprints hash a list of messages written the way Python prints a
list of strings, so that notation is rebuilt here exactly rather than through
Spark's own array-to-string cast (which prints ``[a, b]``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isprintable() rejects (Unicode "Other" and
# "Separator" categories, except the ASCII space).
_NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"

# Whitespace as Python's str.strip() sees it.
_PY_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def py_strip(s: Column) -> Column:
    """Remove leading and trailing whitespace in the Unicode sense."""
    return F.regexp_replace(s, f"^{_PY_SPACE}+|{_PY_SPACE}+\\z", "")


def _escape_char(c: Column, quote: Column) -> Column:
    code = F.ascii(c)
    hexed = F.lower(F.hex(code))
    return (
        F.when(c == F.lit("\\"), F.lit("\\\\"))
        .when(c == quote, F.concat(F.lit("\\"), quote))
        .when(c == F.lit("\t"), F.lit("\\t"))
        .when(c == F.lit("\r"), F.lit("\\r"))
        .when(c == F.lit("\n"), F.lit("\\n"))
        .when(~c.rlike(_NON_PRINTABLE), c)
        .when(code < 256, F.concat(F.lit("\\x"), F.lpad(hexed, 2, "0")))
        .when(code < 65536, F.concat(F.lit("\\u"), F.lpad(hexed, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(hexed, 8, "0")))
    )


def py_str_repr(s: Column) -> Column:
    """Python's ``repr()`` of one string: quoted with ``'`` unless the text holds
    ``'`` and no ``"``; backslash, the chosen quote, tab, CR and LF escaped,
    other non-printable characters as ``\\x``/``\\u`` escapes."""
    quote = F.when(s.contains("'") & ~s.contains('"'), F.lit('"')).otherwise(F.lit("'"))
    simple = F.regexp_replace(s, r"\\", r"\\\\")
    simple = F.when(
        quote == F.lit("'"), F.regexp_replace(simple, "'", "\\\\'")
    ).otherwise(F.regexp_replace(simple, '"', '\\\\"'))
    simple = F.regexp_replace(F.regexp_replace(F.regexp_replace(simple, "\t", r"\\t"), "\r", r"\\r"), "\n", r"\\n")
    other = _NON_PRINTABLE.replace("&&[^ ]]", "&&[^ \t\r\n]]")
    slow = F.array_join(
        F.transform(F.regexp_extract_all(s, F.lit("(?s)(.)"), 1), lambda c: _escape_char(c, quote)), ""
    )
    body = F.when(s.rlike(other), slow).otherwise(simple)
    return F.concat(quote, body, quote)


def py_list_text(arr: Column) -> Column:
    """Python's ``str()`` of a list of strings, e.g. ``['a', "it's"]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, py_str_repr), ", "), F.lit("]"))


def decode_entities(s: Column) -> Column:
    """Decode escaped entities for display, one replacement after another over
    the whole text, then backslash-escape every double quote. The order is part
    of the result: ``&amp;lt;`` ends as ``<``."""
    # Replacements in the order they are applied: (escaped form, decoded character).
    steps = [
        ("&#39;", "'"), ("&#47;", "/"), ("&quot;", '"'), ("%3A", ":"), ("%2F", "/"),
        ("%2E", "."), ("&amp;", "&"), ("&gt;", ">"), ("%7C", "|"), ("&lt;", "<"),
    ]
    for escaped, plain in steps:
        s = F.replace(s, F.lit(escaped), F.lit(plain))
    return F.replace(s, F.lit('"'), F.lit('\\"'))


def sha256_hex(s: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(s.cast("binary"), 256)


def unit_suffix(target: Column) -> Column:
    """Suffix printed after a figure in issue bodies."""
    return (
        F.when(target == F.lit("throughput"), F.lit(" RPS"))
        .when(target == F.lit("response_time"), F.lit(" ms"))
        .otherwise(F.lit(" %"))
    )


def unit_short(target: Column) -> Column:
    """Unit printed in CI test cases: ``ms``, ``req/s``, ``%``, or ``None`` for
    targets that have none."""
    return (
        F.when(target == F.lit("response_time"), F.lit("ms"))
        .when(target == F.lit("throughput"), F.lit("req/s"))
        .when(target == F.lit("error_rate"), F.lit("%"))
        .otherwise(F.lit("None"))
    )


def py_float_text(x: Column) -> Column:
    """A double as Python prints it: shortest round-trip digits, ``.0`` on whole
    values, plain notation from 1e-4 up to 1e16 (``10000000.0``, ``0.0005``)
    and ``1e+16`` style outside it. Null prints as ``None``.

    Spark already prints plain notation between 1e-3 and 1e7; outside that it
    prints ``d.dddE±x``, which is rewritten from its digits and exponent.
    """
    raw = x.cast("string")
    is_sci = raw.rlike(r"E-?[0-9]+$")
    sign = F.regexp_extract(raw, r"^(-?)", 1)
    lead = F.regexp_extract(raw, r"^-?([0-9])\.", 1)
    frac = F.regexp_extract(raw, r"\.([0-9]+)E", 1)
    frac = F.when(frac == F.lit("0"), F.lit("")).otherwise(frac)
    exp = F.regexp_extract(raw, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)

    def zeros(k: Column) -> Column:
        return F.array_join(F.array_repeat(F.lit("0"), k), "")

    # 1e7 <= |x| < 1e16: move the point right by the exponent.
    plain_big = F.when(exp >= n - 1, F.concat(sign, digits, zeros(exp - n + 1), F.lit(".0"))).otherwise(
        F.concat(sign, F.substring(digits, 1, exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(1000)))
    )
    # 1e-4 <= |x| < 1e-3: one more leading zero than Spark allows.
    plain_small = F.concat(sign, F.lit("0."), zeros(-exp - 1), digits)
    mantissa = F.when(frac == F.lit(""), lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_text = F.when(exp < 0, F.concat(F.lit("-"), F.lpad((-exp).cast("string"), 2, "0"))).otherwise(
        F.concat(F.lit("+"), F.lpad(exp.cast("string"), 2, "0"))
    )
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)
    text = (
        F.when(~is_sci, raw)
        .when((exp >= 7) & (exp < 16), plain_big)
        .when(exp == -4, plain_small)
        .otherwise(scientific)
    )
    return (
        F.when(x.isNull(), F.lit("None"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(text)
    )


def py_number_text(x: Column, integral: Column | bool) -> Column:
    """A figure as the reports print it: whole numbers (counts, percentiles,
    integer limits) without a fraction, everything else as ``py_float_text``."""
    integral = F.lit(integral) if isinstance(integral, bool) else integral
    whole = F.when(x.isNull(), F.lit("None")).otherwise(
        F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long").cast("string")
    )
    return F.when(integral, whole).otherwise(py_float_text(x.cast("double")))


def generator_type(name: Column) -> Column:
    """The generator family of a database or generator name: the text before
    the first ``_``."""
    return F.substring_index(name, "_", 1)


def latency_json() -> Column:
    """The latency figures of a summary row as a JSON object, a space after each colon and comma."""
    exact = [py_float_text(F.col(c).cast("double")) for c in ("min", "max", "mean")]
    whole = [F.col(c).cast("string") for c in ("pct50", "pct75", "pct90", "pct95", "pct99")]
    names = ("min", "max", "mean", "pct50", "pct75", "pct90", "pct95", "pct99")
    pairs = [F.concat(F.lit(f'"{name}": '), value) for name, value in zip(names, [*exact, *whole])]
    return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))
