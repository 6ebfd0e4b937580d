"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks. Some stand in tags or classes that say what they are, such as
an article, a menu or an advert: these are tied to their label. From them a logistic
classifier learns what content looks like (length, links, headings), and gives all other
blocks the cost of calling them content and of calling them boilerplate. Neighbours in the
page, more so those with the same parent, are drawn to the same label as strongly as the
known blocks agree with their neighbours. The labelling of least total cost is the minimum
cut between two terminals, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import id_and_text, map_batches, map_texts

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HINT = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|footer|side-?bar|widget|"
    r"comments?|replies|disqus|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
    r"login|search|contentinfo|complementary)(?![a-z])",
    re.I,
)
#: Tags that run inside a block; any other starts a new one. A line break is white space.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup svg time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Class names on these say what else the page has, not what they hold.
WHOLE = frozenset(("html", "body", "main", "article"))
#: Tags that say what they enclose. A header is boilerplate unless it stands in an article.
CONTENT = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav header footer aside form head button select dialog menu".split())
SAMPLE_PAGES = 1000  # about as many pages, chosen by checksum, teach the classifier
CERTAIN = 1e6  # ties a block to its label: no sum of edges comes near
MOST_PULL = 1.0  # of one edge, so that a few plain blocks between others can keep their own label
LEAST_FLOW = 1e-9  # anything below is a rounding error


@dataclass(frozen=True)
class Costs:
    """How blocks are judged whose markup says nothing; the defaults serve until pages teach better ones."""

    #: Log odds of content: of any block, per 100 characters (400 at most), if all is linked, of a heading.
    weights: tuple[float, float, float, float] = (-0.5, 0.5, -3.0, 1.0)
    next_pull: float = 0.3  # between adjacent blocks
    sibling_pull: float = 0.3  # between successive blocks with one parent


@dataclass
class Block:
    """Text between two block tags, with what stands around it."""

    parent: int
    role: int  # 1 content, -1 boilerplate, 0 unknown, as the tags around it say
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(map(unescape, self.pieces)).split())

    def signs(self, text: str) -> tuple[float, float, float, float]:
        """What the classifier sees, in steps coarse enough to count equal blocks."""
        return 1.0, min(len(text) // 25, 16) / 4, round(4 * min(self.linked / len(text), 1)) / 4, float(self.heading)


def blocks_of(html: str) -> list[tuple[str, Block]]:
    """The non-empty blocks of a page with their texts. Tags that are never closed end with
    their parent."""
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, role that it and all around it give, number
    found, at, number, in_link = [Block(0, 0)], 0, 0, 0
    still_open: Counter[str] = Counter()

    def close(name: str) -> None:
        while still_open[name]:
            last = stack.pop()[0]
            still_open[last] -= 1
            if last == name:
                break

    def add(text: str) -> None:
        if text:
            found[-1].pieces.append(text)
            found[-1].linked += len(text) if in_link else 0

    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = 0 if closing else 1
        if name == "br":
            add(" ")
        if name == "svg" and attributes.endswith("/"):
            continue
        if name in _RAW and not closing:
            end = _RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif closing:
            close(name)
        elif name not in VOID and not attributes.endswith("/"):
            role = stack[-1][1]
            if name in BOILERPLATE and not (name == "header" and still_open["article"]):
                role = -1
            elif attributes and name not in WHOLE and _HINT.search(" ".join("".join(m) for m in _NAMES.findall(attributes))):
                role = -1
            elif name in CONTENT and not role:
                role = 1
            number += 1
            if name == "p":  # a paragraph ends the one before
                close("p")
            stack.append((name, role, number))
            still_open[name] += 1
        if name not in INLINE:
            heading = name in ("h1", "h2", "h3") and not closing
            found.append(Block(stack[-2 if len(stack) > 1 else -1][2], stack[-1][1], heading))
    add(html[at:])
    return [(text, block) for block in found if block.pieces and (text := block.text())]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it ends on the source's side.

    A positive score is the capacity from the source, a negative one that to the sink;
    edges hold in both directions. Each pass measures how far every node is from the
    source and fills all shortest ways at once, so long pages need few passes.
    """
    left = list(scores)  # what each node can still take in (above 0) or give off
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    while True:
        level = {i: 0 for i, s in enumerate(left) if s > LEAST_FLOW}
        starts = list(level)
        queue = list(starts)
        for at in queue:
            for to, capacity in near[at].items():
                if capacity > LEAST_FLOW and to not in level:
                    level[to] = level[at] + 1
                    queue.append(to)
        if not any(left[at] < -LEAST_FLOW for at in queue):
            return [i in level for i in range(len(scores))]
        onward = {at: [to for to in near[at] if level.get(to) == level[at] + 1] for at in queue}
        for start in starts:
            _fill_ways(start, left, near, onward)


def _fill_ways(start: int, left: list[float], near: list[dict[int, float]], onward: dict[int, list[int]]) -> None:
    """Send what ``start`` has left along the edges in ``onward``, dropping those that lead nowhere."""
    path = [start]
    while path and left[start] > LEAST_FLOW:
        at = path[-1]
        if left[at] < -LEAST_FLOW:
            steps = list(zip(path, path[1:]))
            flow = min(left[start], -left[at], *(near[a][b] for a, b in steps))
            left[start] -= flow
            left[at] += flow
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            path = [start]
        elif not onward[at]:
            path.pop()
            if path:
                onward[path[-1]].pop()
        elif near[at][onward[at][-1]] > LEAST_FLOW:
            path.append(onward[at][-1])
        else:
            onward[at].pop()


def neighbours(blocks: list[tuple[str, Block]]) -> Iterator[tuple[int, int, bool]]:
    """Pairs of adjacent blocks, and (marked true) of successive blocks with one parent."""
    last_of: dict[int, int] = {}
    for i, (_, block) in enumerate(blocks):
        if i:
            yield i - 1, i, False
        if block.parent in last_of:
            yield last_of[block.parent], i, True
        last_of[block.parent] = i


def main_text(html: str, costs: Costs = Costs()) -> str:
    """The content blocks of a page in their order, one line each."""
    blocks = blocks_of(html)
    scores = [
        CERTAIN * block.role if block.role else sum(w * x for w, x in zip(costs.weights, block.signs(text)))
        for text, block in blocks
    ]
    edges = [(a, b, costs.sibling_pull if same_parent else costs.next_pull) for a, b, same_parent in neighbours(blocks)]
    return "\n".join(text for (text, _), content in zip(blocks, minimum_cut(scores, edges)) if content)


def _count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal blocks of known role, and neighbours of known role that agree or differ."""
    for batch in batches:
        seen: Counter[tuple] = Counter()
        for html in batch.column("text").to_pylist():
            blocks = blocks_of(html)
            seen.update(("block", *block.signs(text)[1:], block.role > 0) for text, block in blocks if block.role)
            for a, b, same_parent in neighbours(blocks):
                if one := blocks[a][1].role * blocks[b][1].role:
                    seen["sibling" if same_parent else "next", 0.0, 0.0, 0.0, one > 0] += 1
        columns = [*zip(*seen)] or [()] * 5
        types = (pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns, types), pa.array(seen.values(), pa.int64())],
            names=["kind", "size", "linked", "heading", "yes", "n"],
        )


def learn_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Costs:
    """Fit the costs to the blocks of about ``sample_pages`` pages that say what they are.

    Only counts of equal blocks reach Spark's driver. The default costs are the prior, so
    pages that teach nothing leave them as they are.
    """
    rows = id_and_text(pages, id_col, html_col)
    share = min(1.0, sample_pages / max(pages.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < int(1_000_000 * share))
    schema = "kind string, size double, linked double, heading double, yes boolean, n long"
    counts = map_batches(chosen.select("text"), schema, _count_known).groupBy("kind", "size", "linked", "heading", "yes")
    found = sorted(counts.agg(F.sum("n").alias("n")).collect())
    prior = Costs()

    def pull(kind: str, default: float) -> float:
        agree, differ = (sum(r.n for r in found if r.kind == kind and r.yes == yes) for yes in (True, False))
        return min(max(np.log((agree + 1) / (differ + 1)) / 2, 0.0), MOST_PULL) if agree + differ else default

    blocks = [r for r in found if r.kind == "block"]
    weights = fit_weights(
        np.array([(1.0, r.size, r.linked, r.heading) for r in blocks]).reshape(-1, 4),
        np.array([r.yes for r in blocks], float),
        np.array([r.n for r in blocks], float),
        np.array(prior.weights),
    )
    return Costs(tuple(weights.tolist()), float(pull("next", prior.next_pull)), float(pull("sibling", prior.sibling_pull)))


def fit_weights(signs: np.ndarray, content: np.ndarray, n: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logistic regression of ``n`` equal cases a row, drawn to ``prior`` as by a normal distribution.

    The curvature is replaced by its upper bound, so every step lowers the loss.
    """
    weights, bound = prior.copy(), (signs.T * n) @ signs / 4 + np.eye(len(prior))
    for _ in range(2000):
        chance = 1 / (1 + np.exp(-np.clip(signs @ weights, -50, 50)))
        step = np.linalg.solve(bound, signs.T @ (n * (chance - content)) + weights - prior)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``id``, the columns in ``keep`` and ``text`` for every page; empty where a page has no
    main text or no source. Repeated rows are repeated in the result."""
    costs = learn_costs(pages, id_col, html_col)
    ids = F.struct(pages[id_col].alias("id"), *(pages[c] for c in keep or []))
    rows = pages.select(ids.alias("id"), F.coalesce(pages[html_col], F.lit("")).alias("text"))

    def extract(_, texts):
        return {"text": pa.array([main_text(t.decode(), costs) for t in texts], pa.string())}

    return map_texts(rows, "text string", extract).select("id.*", "text")
