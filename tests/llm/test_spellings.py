"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from revisa.llm.spellings import spelling_variants, words_of


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for text in texts for w in words_of(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_equals_a_comparison_of_all_words(spark, corpus):
    choose = random.Random(3)
    texts = [None, "", "1 2 3", "Ab cd", "ÉCOLE école ×÷×÷×"]
    for letters, lengths in (("ab", (4, 9)), ("abé", (5, 7)), ("abc", (5, 6))):
        words = ["".join(choose.choices(letters, k=choose.randint(*lengths))) for _ in range(150)]
        weights = [choose.choice([1, 4, 16, 64]) for _ in words]
        texts += [" ".join(choose.choices(words, weights, k=60)) for _ in range(60)]
    texts += ["letter lettter leter lettr " * 3, "x" * 50_000, " ".join(["x" * 50_000] * 3 + ["x" * 49_999] * 9)]
    got = {tuple(r) for r in spelling_variants(corpus(texts)).collect()}
    assert got == expected(texts)
    assert max(near for *_, near, _ in got) > 5


def test_empty_table(spark, corpus):
    assert spelling_variants(corpus([])).collect() == []
