"""The similarity test behind error-variant de-duplication.

``similarity(new, kept)`` is ``difflib.SequenceMatcher(None, new, kept).ratio()``:
2M/T over matching blocks, with the standard library's automatic junk rule
for long second arguments. The argument order matters (the ratio is not
symmetric). The cheap upper bounds ``real_quick_ratio`` and ``quick_ratio``
are tested first, so most dissimilar pairs never run the full match.
"""

from __future__ import annotations

from difflib import SequenceMatcher


class KeptValues:
    """Values kept so far for one list, each with a matcher already indexed on
    it (the kept value is the second sequence, which difflib indexes)."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.values: list[str] = []
        self._matchers: list[SequenceMatcher] = []

    def add(self, value: str) -> None:
        m = SequenceMatcher(None, autojunk=True)
        m.set_seq2(value)
        self.values.append(value)
        self._matchers.append(m)

    def has_similar(self, new: str) -> bool:
        t = self.threshold
        for m in self._matchers:
            m.set_seq1(new)
            if m.real_quick_ratio() > t and m.quick_ratio() > t and m.ratio() > t:
                return True
        return False


class VariantWalk:
    """The walk over one error key's rows in log order. The first row starts
    the response, params and message lists; each later row appends its
    response unless a kept response is similar, then its params likewise,
    then its message, stopping at the first list that already holds a similar
    value. Only the kept values are held."""

    def __init__(self, threshold: float = 0.7) -> None:
        self.lists = [KeptValues(threshold), KeptValues(threshold), KeptValues(threshold)]
        self.first = True

    def add(self, values) -> None:
        for kept, value in zip(self.lists, values):
            if self.first:
                kept.add(value)
                continue
            if kept.has_similar(value):
                break
            kept.add(value)
        self.first = False

    def result(self) -> tuple[list[str], list[str], list[str]]:
        return self.lists[0].values, self.lists[1].values, self.lists[2].values


def keep_variants(rows, threshold: float = 0.7) -> tuple[list[str], list[str], list[str]]:
    """Run the walk over an iterable of (response, params, message) rows."""
    walk = VariantWalk(threshold)
    for values in rows:
        walk.add(values)
    return walk.result()
