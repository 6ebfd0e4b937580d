"""Plain single-machine versions of the corpus operators, written from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

UPPER = {c: c + 32 for c in range(65, 91)}
BLANKS = " \t\n\x0b\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_groups(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(UPPER)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha(t)) for t, ids in groups.items() for i in ids}


def contamination(docs, items, window=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    patterns = defaultdict(set)
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for at in range(len(found) - n + 1 if n else 0):
            patterns[tuple(found[at : at + n])].add(item)
    sizes = {len(p) for p in patterns}
    out = {}
    for i, text in docs:
        found, hit, met = words(text), set(), set()
        for n in sizes:
            for at in range(len(found) - n + 1):
                if items_here := patterns.get(tuple(found[at : at + n])):
                    hit.update(range(at, at + n))
                    met |= items_here
        out[i] = (len(found), len(hit), len(met), sha(",".join(sorted(map(str, met)))), bool(hit) and 20 * len(hit) >= len(found))
    return out


def fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    n = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1 if n else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, distance=4):
    prints = {i: fingerprint(t) for i, t in docs}
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (f"{prints[i]:016x}", find(i)) for i in ids}


def repeated_lines(docs, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def base_spans(text):
    kinds = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )
    found = [
        (m.start(), number, f"{kind}:{m.start()}:{m.end()}")
        for number, (kind, pattern, group, least) in enumerate(kinds)
        for m in re.finditer(pattern, text or "", re.A)
        if len(m[group]) >= least
    ]
    return [s for *_, s in sorted(found)]
