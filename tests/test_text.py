"""Text expressions agree with Python's own notation on generated inputs."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadlens.functions.text import decode_entities, py_float_text, py_list_text, py_strip, sha256_hex

FLOATS = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from([0.0, -0.0, 0.62, 10.0, 1e7, 1e16, 1e-4, 5e-4, 0.001, 123456789.5, 2.675, 1e22, 1.5e-7]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(FLOATS, min_size=200, max_size=200))
def test_float_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(py_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


TEXTS = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(TEXTS, max_size=3), min_size=150, max_size=150))
def test_list_text_matches_python(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "a array<string>")
    got = [r[0] for r in df.select(py_list_text(F.col("a"))).collect()]
    assert got == [str(v) for v in lists]


def test_list_text_quotes_and_escapes(spark):
    # Made-up messages covering each quoting and escaping rule.
    cases = [["it's"], ['say "hi"'], ["both ' and \""], ["tab\there"], ["back\\slash"], ["bell\x07"], ["nbsp\xa0"], []]
    df = spark.createDataFrame([(v,) for v in cases], "a array<string>")
    assert [r[0] for r in df.select(py_list_text(F.col("a"))).collect()] == [str(v) for v in cases]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\x0b\x0c\x1c\x85\xa0 　ab", max_size=8), min_size=100, max_size=100))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(py_strip(F.col("s"))).collect()] == [t.strip() for t in texts]


def test_decode_entities(spark):
    df = spark.createDataFrame([("&#39; &#47; %3A %2F %2E &amp; &gt; %7C &lt;",), ("&amp;lt;b&amp;gt; %3a",), ('say "x"',)], "s string")
    got = [r[0] for r in df.select(decode_entities(F.col("s"))).collect()]
    assert got == ["' / : / . & > | <", "<b> %3a", 'say \\"x\\"']


def test_sha256_of_unicode(spark):
    text = "Suche_Ergebnisse_für_Größe 検索"
    got = spark.createDataFrame([(text,)], "s string").select(sha256_hex(F.col("s"))).first()[0]
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()
