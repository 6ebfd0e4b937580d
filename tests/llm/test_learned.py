"""Operators that learn, mix or label: held-out accuracy, stated properties, odd input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from loadlens.llm import contamination, jobs, line_dedup, mixing, quality, toxicity
from loadlens.llm.html_text import Costs, fit_weights, learn_costs, main_text, main_texts, minimum_cut

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, score double, row int, hash string"
LABELS = "doc_id long, quality int, toxic int"


def odd_documents(spark):
    """Repeated rows, nulls in every column, clashing column names, one very long text."""
    rows = [(i, f"plain words number {i} of a calm text", "en", f"s{i % 3}", 9, "x", 0.5, i, "h") for i in range(1, 25)]
    rows += [(30, "w " * 200_000, None, None, None, None, None, None, None), (31, "", "en", "s1", 0, "", 0.0, 0, "")]
    rows += [(None, "a text without an id", None, None, None, None, None, None, None), (32, *[None] * 8)]
    return spark.createDataFrame(rows + rows[:3] + rows[-2:], DOCS)


def held_out_results(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    good, bad = ([r for r in rows if r[label] == v] for v in (1, 0))
    return sum(r["predicted"] for r in good) / len(good), sum(r["predicted"] for r in bad) / len(bad)


def test_quality_on_held_out_rows(spark, small_dir):
    found, wrong = held_out_results(spark, small_dir, jobs.quality_scores(spark, small_dir), "quality")
    assert found >= 0.95 and wrong <= 0.05


def test_toxicity_on_held_out_rows(spark, large_dir):
    found, wrong = held_out_results(spark, large_dir, jobs.toxicity_scores(spark, large_dir), "toxic")
    assert found >= 0.9 and wrong <= 0.01


def test_held_out_labels_teach_nothing(spark, tiny_dir):
    """Turning the held-out labels round changes no score."""
    docs, labels = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("documents", "labels"))
    turned = labels.selectExpr(
        "doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - quality, quality) as quality",
        "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - toxic, toxic) as toxic",
    )
    for score in (quality.score_quality, toxicity.score_toxicity):
        before, after = ({r["id"]: r["score"] for r in score(docs, known).collect()} for known in (labels, turned))
        assert before == pytest.approx(after)


def test_water_filling(spark):
    """The first source is capped at three times its size; weights share out the rest."""
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 1970 * 2 / 8, "c": 1970 / 8, None: 1970 * 5 / 8})


def test_mix_comes_near_its_targets(spark, large_dir):
    mix = mixing.mixed(spark.read.parquet(f"{large_dir}/documents.parquet")).selectExpr("row.source", "*")
    sums = mix.groupBy("source").agg({"target": "max", "size": "sum"}).count()
    taken = mix.groupBy("source").agg(*map(mixing.F.expr, ("max(target) t", "sum(size * copies) n", "max(size) m"))).collect()
    assert sums == 20 and all(abs(r["t"] - r["n"]) <= r["m"] for r in taken)
    assert mix.where("copies > 3 or copies < 0").count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<nav><a href=/>Home</a> <a href=/b>More</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b><br>line &lt;x&gt; &copy;<p>Second
paragraph.<div class=ad>Buy now</div><p>Short.</p><form>Mail <input name=a></form>
<section id="comments"><p>A reader wrote a rather long comment here, with many words.</p></section></article>
<aside>Read also</aside><script>var a = "<p>no</p>";</script><footer>Imprint</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A title & more\nFirst bold line <x> ©\nSecond paragraph.\nShort."
    assert main_text("") == main_text("<p>") == main_text("<script>") == ""


def test_split_references_and_closed_drawings():
    assert main_text("<article><p>AT&<b>amp;</b> &lt;x</p><svg/><p>after <svg><text>no</text></svg> it</p></article>") == "AT&amp; <x\nafter it"


def test_deeply_nested_tags_take_linear_time():
    import time

    start = time.monotonic()
    assert main_text("<article>" + "<div>" * 150_000 + "deep text" + "</i></div>" * 150_000) == "deep text"
    assert time.monotonic() - start < 15


def test_main_text_of_whole_table(spark, small_dir):
    """Everything between the article tags, and nothing else, is main text."""
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    letters = "regexp_replace(regexp_replace({}, '<[^>]*>', ''), '&[a-z]+;?|[^a-z]', '')"
    article = "regexp_extract(html, '(?s)<article>(.*)</article>', 1)"
    found = main_texts(pages, keep=["html"]).selectExpr(
        "length(text) n", f"{letters.format(article)} = {letters.format('text')} or html like '%&am%' same"
    )
    assert found.where("n > 0 and same").count() == pages.count()


def test_pages_that_say_what_is_what_teach_the_others(spark):
    """Articles and menus of some pages decide about a page of plain ``div`` tags, where a
    short line stays because its neighbours do."""
    long = "A long and winding sentence that goes on and on, as those of articles do. " * 4
    article = f"<article><h1>Title</h1><p>{long}</p><p>Brief.</p><p>{long}</p></article>"
    taught = f"<nav><a href=x>Home</a></nav><div class=ad>Buy now</div>{article}<aside>Read also</aside><footer>Imprint</footer>"
    costs = learn_costs(spark.createDataFrame([(i, taught) for i in range(50)] + [(50, None)], "page_id int, html string"))
    assert costs.weights[1] > Costs().weights[1] and costs.weights[2] < 0 < costs.sibling_pull
    plain = f"<div><div><a href=x>Home</a></div><div><a href=y>News</a></div></div><div><p>{long}</p><p>Brief.</p><p>{long}</p></div>"
    line = long.strip()
    assert main_text(plain, costs) == f"{line}\nBrief.\n{line}"
    assert main_text(plain, Costs(costs.weights, 0.0, 0.0)) == f"{line}\n{line}"
    assert main_text(PAGE, costs) == main_text(PAGE)
    assert learn_costs(spark.createDataFrame([(1, "<p>x"), (None, None)], "page_id int, html string")) == Costs()


def test_fitted_weights_have_the_least_loss():
    import numpy as np

    draw = np.random.default_rng(3)
    signs, content, n = draw.normal(size=(40, 4)), draw.integers(0, 2, 40).astype(float), draw.integers(1, 9, 40).astype(float)
    prior = np.array([-0.5, 0.5, -3.0, 1.0])
    loss = lambda w: (n * np.logaddexp(0, (1 - 2 * content) * (signs @ w))).sum() + ((w - prior) ** 2).sum() / 2
    best = fit_weights(signs, content, n, prior)
    assert all(loss(best) <= loss(best + 0.01 * draw.normal(size=4)) for _ in range(200))


def test_minimum_cut():
    """Every labelling of small random graphs costs at least as much."""
    import itertools
    import random

    draw = random.Random(1)
    for _ in range(200):
        n = draw.randint(1, 6)
        scores = [draw.randint(-5, 5) for _ in range(n)]
        edges = [(a, b, draw.randint(0, 4)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.6]
        cost = lambda chosen: sum(abs(s) for s, c in zip(scores, chosen) if (s > 0) != c) + sum(
            w for a, b, w in edges if chosen[a] != chosen[b]
        )
        assert cost(minimum_cut(scores, edges)) == min(map(cost, itertools.product((False, True), repeat=n)))


def test_long_page():
    """Thousands of articles and menus in turn, and markup that never ends."""
    part = f"<article><p>{'long text here ' * 20}</p></article><nav><a href=x>menu</a></nav>"
    assert main_text(part * 5000).count("\n") == 4999
    assert "menu" not in main_text(part * 5000)
    main_text("<" * 50_000 + "a" * 50_000)


def test_pipeline_stages(spark, tiny_dir):
    """Each stage takes odd rows and none, and passes on the columns of its documents."""
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, tiny_dir)
            assert kept.columns == docs.columns and (kept.count() > 0) == (docs.count() > 0)


def test_pipeline(spark, tiny_dir):
    mix = corpus_pipeline.run(spark, tiny_dir)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert mix.where("n_chars <> length(text)").count() == 0 < mix.count()


def test_empty_texts_have_the_quality_of_known_empty_texts(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else f"some good text {i}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)], "doc_id long, quality int")
    scores = {r["id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert all(scores[i] == 0 for i in range(1, 40, 2)) and all(scores[i] > 0.5 for i in range(0, 40, 2))


def test_column_names_with_dots(spark):
    docs = spark.createDataFrame([(1, "a text", "s", 2), (2, None, "s", 3)], "doc_id long, text string, source string, `a.b` int")
    assert {r["row"]["a.b"] for r in mixing.mixed(docs).collect()} == {2, 3}
    assert {r["row"]["a.b"] for r in line_dedup.without_repeated_lines(docs).collect()} == {2, 3}
