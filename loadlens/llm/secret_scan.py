"""Secrets in text: credential patterns and strings that look random.

Patterns find assignments, access keys and long hexadecimal runs. A battery of
randomness tests finds further strings: for each long token the smallest encoding
that holds all its characters is inferred, and under the hypothesis "random in this
encoding" chi-squared tests of the alphabet, a runs test and a serial-correlation
test are made. The p-values of random tokens are spread evenly, those of names and
paths lie near 0, the nearer the longer they are. So for each length class the tokens
of all documents show how many random ones there are, and the class gets the lowest
p-value from which on few of the reported tokens are false discoveries. Everything
runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.session import materialize

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"([0-9a-f]{24,})"
#: A long run of letters and digits with both among it.
TOKEN = r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,})"
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of each encoding in the order of their values, smallest alphabet first.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "BASE36": DIGITS + UPPER,
    "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
STEPS = 200  # in which p-values are counted
LEAST_CHARS = 20  # of a random token; each length class doubles the length
PIECE = 64  # numbers that are added up at a time


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of 0 and all numbers up to each place of an array.

    Arrays grow by copying, so it works on short pieces first and then on their totals.
    """

    def along(values: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(combine(last(done), x))))

    def pieces(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(PIECE))
        return F.transform(starts, lambda at: along(F.slice(values, at + 1, F.lit(PIECE))))

    def joined(parts: Column) -> Column:
        totals = along(F.transform(parts, lambda part: F.try_element_at(part, F.lit(-1))))
        shifted = lambda before: F.transform(parts, lambda part, i: F.transform(part, lambda x: combine(F.get(before, i), x)))
        return F.flatten(_bound(F.concat(F.array(F.lit(0)), totals), shifted))

    return _bound(_bound(numbers, pieces), joined)


def matches(text: Column, pattern: str, kind: int, value_group: int = 1, min_chars: int = 0) -> Column:
    """``start, kind, end, value`` of the leftmost non-overlapping matches, in characters.

    The pieces between the matches give their positions. ``min_chars`` holds for the
    value, and is applied after matching.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("chars"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda p: p["gap"] + p["chars"]), lambda a, b: a + b)
        span = lambda p, end: F.struct((end - p["chars"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["value"].alias("value"))
        return _bound(ends, lambda ends: F.transform(found, lambda p, i: span(p, F.get(ends, i))))

    spans = _bound(F.filter(parts, lambda p: p["chars"].isNotNull()), placed)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.char_length(s["value"]) >= min_chars)).otherwise(none)


def outside(tokens: Column, base: Column) -> Column:
    """The tokens that overlap no base span. Neither overlap among themselves, so in the order of
    their starts only the furthest end before a token and the span after it matter."""
    is_token = lambda s: s["kind"] == KINDS.index("random")

    def apart(spans: Column) -> Column:
        base_ends = running(F.transform(spans, lambda s: F.when(is_token(s), 0).otherwise(s["end"])), F.greatest)
        free = lambda ends: F.filter(
            spans,
            lambda s, i: is_token(s) & (F.get(ends, i) <= s["start"]) & F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True)),
        )
        return _bound(base_ends, free)

    return F.when((F.size(tokens) > 0) & (F.size(base) > 0), _bound(F.array_sort(F.concat(base, tokens)), apart)).otherwise(tokens)


def _upper_tail(z: Column) -> Column:
    """P(Z >= z) of a standard normal variable, within 0.0002 (Bowling's logistic form)."""
    return 1 / (1 + F.exp(F.least(F.greatest(0.07056 * z * z * z + 1.5976 * z, F.lit(-700.0)), F.lit(700.0))))


def randomness(token: Column) -> Column:
    """p-value of "random in the inferred encoding": evenly spread from 0 to 1 if that is so."""
    alphabet = F.coalesce(
        *(F.when(F.length(F.translate(token, chars, "")) == 0, F.lit(chars)) for chars in ENCODINGS.values()),
        F.lit(UPPER + LOWER + DIGITS + "+/-_"),
    )
    places = lambda alphabet: F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c).cast("double"))
    tests = lambda alphabet: _bound(
        places(alphabet), lambda values: _battery(values, F.char_length(alphabet).cast("double"), _classes(token, alphabet))
    )
    return _bound(alphabet, tests)


def _chi_tail(chi: Column, free: Column) -> Column:
    """P(X >= chi) of a chi-squared variable with ``free`` degrees of freedom (Wilson and Hilferty)."""
    spread = 2 / (9 * free)
    return _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _classes(token: Column, alphabet: Column) -> Column:
    """p-value of the shares of capitals, small letters, digits and signs, as the alphabet has them.

    Names are mostly small letters, which shows in few characters already.
    """
    sizes = lambda text: [F.char_length(F.regexp_replace(text, f"[^{c}]", "")).cast("double") for c in ("A-Z", "a-z", "0-9", "+/_-")]
    n, k = F.char_length(token), F.char_length(alphabet)
    parts = [F.when(size > 0, F.pow(seen - n * size / k, F.lit(2.0)) / (n * size / k)).otherwise(0.0) for seen, size in zip(sizes(token), sizes(alphabet))]
    used = sum(((size > 0).cast("double") for size in sizes(alphabet)), F.lit(0.0))
    return _chi_tail(sum(parts, F.lit(0.0)), used - 1)


def _battery(values: Column, k: Column, classes: Column) -> Column:
    """The tests on a token's ``values`` (1 to ``k``), joined with the one of its ``classes``."""
    n = F.size(values).cast("double")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    squares = total(F.transform(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda x: x == v)).cast("double"), F.lit(2.0))))
    uniform = _chi_tail(k / n * squares - n, k - 1)

    middle = (k + 1) / 2
    after = lambda i: F.get(values, i + 1)
    n_high = F.size(F.filter(values, lambda v: v > middle)).cast("double")
    mixed = 2 * n_high * (n - n_high)
    runs = 1 + F.size(F.filter(values, lambda v, i: (v > middle) != (after(i) > middle)))
    runs_var = mixed * (mixed - n) / (n * n * (n - 1))
    in_runs = F.when(runs_var > 0, 2 * _upper_tail(F.abs(runs - mixed / n - 1) / F.sqrt(runs_var))).otherwise(0.0)

    variance = (k * k - 1) / 12
    lagged = total(F.transform(values, lambda v, i: F.coalesce((v - middle) * (after(i) - middle), F.lit(0.0))))
    serial = 2 * _upper_tail(F.abs(lagged) / (variance * F.sqrt(n - 1)))
    least = F.least(uniform, in_runs, serial, classes, F.lit(1.0))
    return 1 - F.pow(1 - least, F.lit(4.0))  # of the smallest of four


def length_class(chars: Column) -> Column:
    """0 from ``LEAST_CHARS`` characters on, and one more each time the length doubles."""
    return F.floor(F.log2(chars / LEAST_CHARS)).cast("int")


def reporting_steps(tokens: DataFrame, false_discovery: float, missed: float) -> dict[int, int]:
    """For each length ``class`` the first ``step`` of p-values at which tokens are reported.

    Twice the tokens in the upper half estimate the random ones (Storey), as others hardly
    get there. Above a step, what exceeds their even spread is false. Natural tokens
    may come alone, so p-values below ``missed`` are never reported; that bound halves
    from class to class, as longer names have ever smaller p-values. Tokens are counted per
    class and step, so whatever their number, this looks at some thousand rows.
    """
    counts: dict[int, list[int]] = {}
    for row in tokens.groupBy("class", "step").count().collect():
        counts.setdefault(row["class"], [0] * STEPS)[row["step"]] = row["count"]
    limits = {}
    for size, found in counts.items():
        random = 2 * (sum(found[STEPS // 2 :]) + 1)
        least = max(1, math.ceil(missed * STEPS / 2**size))
        few_false = lambda step: sum(found[step:]) - random * (1 - step / STEPS) <= false_discovery * sum(found[step:])
        limits[size] = next(step for step in range(least, STEPS + 1) if few_false(step))
    return limits


def secret_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_discovery: float = 0.1, missed: float = 0.02
) -> DataFrame:
    """``id`` and ``spans`` (``start, kind, end, value``) of every row, sorted by start and kind.

    Positions count characters from 0, the end is exclusive; ``kind`` is a place in
    ``KINDS``. Assignments need a value of 6 characters, access keys 20, hexadecimal
    runs 24. Random tokens are those outside other spans that pass the test battery: about
    ``false_discovery`` of them may be something else, and ``missed`` of the random ones fail.
    Null and empty texts have no spans; repeated rows are repeated in the result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    base = F.concat(matches(text, ASSIGN, 0, 2, 6), matches(text, ACCESS, 1, 1, 20), matches(text, HEX, 2))
    found = docs.select(docs[id_col].alias("id"), base.alias("base"), matches(text, TOKEN, 3).alias("tokens"))
    free = outside(F.col("tokens"), F.col("base"))
    step = lambda t: F.least(F.floor(randomness(t["value"]) * STEPS), F.lit(STEPS - 1)).cast("int")
    tested = materialize(
        found.withColumn("tokens", free).withColumn(
            "tokens",
            F.transform(
                "tokens",
                lambda t: F.struct(t.alias("span"), step(t).alias("step"), length_class(F.char_length(t["value"])).alias("class")),
            ),
        )
    )
    limits = reporting_steps(tested.select(F.inline("tokens")), false_discovery, missed)
    first = F.array(*(F.lit(limits.get(size, STEPS)) for size in range(max(limits, default=0) + 1)))
    random = F.transform(F.filter("tokens", lambda t: t["step"] >= F.get(first, t["class"])), lambda t: t["span"])
    return tested.select("id", F.array_sort(F.concat("base", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
