"""Token alignment against a plain version that compares all byte intervals."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import pairwise

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loadlens.llm.alignment import aligned_tokens, byte_alphabet

# Texts made up for the test: odd white space, special-token strings, other scripts, emoji.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "a"), (5, "Hello world, hello  worlds!\n\n\tindented"), (6, "<|endoftext|> <s> </s>"),
    (7, "naïve façade 日本語 𝒳👩‍👩‍👧 \x00\x07"), (8, "under▁score"), (9, "ab" * 3000), (10, "same text here"), (10, "same text here"),
    (None, "no id, same text here"), (11, "it's 12,345.67 € don't"), (12, "  x\r\n"), (13, "trailing  "),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows, files):
    a_model = Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = byte_alphabet()
    cut = []
    for i, text in rows:
        a = [(t, bytes(alphabet[c] for c in a_model.id_to_token(t))) for t in a_model.encode(f" {text}", add_special_tokens=False).ids]
        b = []
        for t in b_model.encode(text or ""):
            piece = b_model.id_to_piece(t)
            b.append((t, bytes([t - b_model.piece_to_id("<0x00>")]) if b_model.is_byte(t) else piece.replace("▁", " ").encode()))
        whole = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        spans = []
        for side in (a, b):
            at, placed = 0, []
            for t, x in side:
                placed.append((at, at + len(x), t))
                at += len(x)
            spans.append(placed)
        cut.append((i, *spans))
    links = [[(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] if len(a) < 2000 else None for _, a, b in cut]
    for n, (_, a, b) in enumerate(cut):
        if links[n] is None:  # the very long one: by bytes
            owner = lambda side: [(k, t) for k, (s, e, t) in enumerate(side) for _ in range(s, e)]
            links[n] = [(x[1], y[1]) for x, y in sorted(set(zip(owner(a), owner(b))))]
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = []
    for (i, a, b), found in zip(cut, links):
        ends = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
        text = ";".join(
            "|".join(",".join(str(t) for s, _, t in side if lo <= s < hi) for side in (a, b)) for lo, hi in pairwise(ends)
        )
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        sums = sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found)
        out.append((str(i), len(a), len(b), len(ends) - 1, len(found), *sums, digest))
    return sorted(out)


@pytest.mark.parametrize("shared", [4_000_000, 5, 0])
def test_alignment(spark, files, shared):
    """Also where most pairs, or all, are too rare for the shared table."""
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, row string").repartition(3)
    found = aligned_tokens(docs, *(open(f, "rb").read() for f in files), max_shared_pairs=shared)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == plain(ODD, files)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, *(open(f, "rb").read() for f in files)).collect() == []
