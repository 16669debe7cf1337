"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from revisa.llm import collocations as c


def expected(docs: list[tuple], longest: int, least: int, most: int) -> set[tuple]:
    """The contract of the operator, counted phrase by phrase in one process."""
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for lang, text in docs:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * covered[p] >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def write(spark, rows: list[tuple], folder: str) -> str:
    docs = [(n, lang, text, "x", 1, 2) for n, (lang, text) in enumerate(rows)]
    # Extra columns whose names the operator uses itself.
    schema = "doc_id bigint, lang string, text string, prefix string, n int, slice int"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture
def rows() -> list[tuple]:
    choose = random.Random(5)
    words = ["of", "the", "New", "york", "é", "Éa", "a-b", "x y", "city", "hall", "�"]
    weights = [30, 30, 9, 9, 3, 3, 3, 3, 6, 6, 1]
    marks = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", "\x0b", " ;"]
    rows = [(lang, None) for lang in ("en", None)] + [("en", ""), ("de", " \t.,"), ("fr", "one two")]
    for n in range(300):
        text = "".join(choose.choices(words, weights)[0] + choose.choice(marks) for _ in range(choose.randrange(40)))
        rows += [(choose.choice(["en", "en", "de", None]), text)] * (3 if n % 50 == 0 else 1)
    return rows + [("en", "New york city hall " * 20_000)]


def test_equals_a_plain_count(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_BYTES", 1 << 10)
    got = c.top_collocations(spark, write(spark, rows, str(tmp_path)), 20)
    assert {tuple(r) for r in got.collect()} == expected(rows, 3, 10, 20)


def test_longer_phrases_and_a_full_map(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(c, "LEAST_BITS", 8)
    monkeypatch.setattr(c, "MOST_BITS", 8)
    docs = spark.read.parquet(f"{write(spark, rows, str(tmp_path))}/documents.parquet")
    got = {(r.lang, r.phrase, r.a, r.l, r.r, r.score) for r in c.collocations(docs, longest=4, least=5).collect()}
    assert got == {(row[0], *row[2:6], row[7]) for row in expected(rows, 4, 5, 10**6)}


def test_stored_corpus_and_empty_table(spark, tmp_path, stored_texts):
    rows = [("en", text) for _, text in stored_texts]
    assert {tuple(r) for r in c.top_collocations(spark, write(spark, rows, str(tmp_path / "a"))).collect()} == expected(rows, 3, 10, 2000)
    assert c.top_collocations(spark, write(spark, [], str(tmp_path / "b"))).collect() == []


def test_map_of_many_frequent_phrases_takes_little_memory(spark):
    phrases = spark.range(500_000).select(F.concat_ws(" ", F.lit("word"), F.col("id").cast("string")).alias("phrase"))
    tracemalloc.start()
    frequent = c._frequent_phrases(phrases)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Eight million bits are a megabyte.
    assert frequent.bits == 1 << 23 and peak < 16 << 20
    word = np.uint64(crc32(b"word"))
    second = np.array([crc32(str(n).encode()) for n in range(0, 500_000, 1000)], np.uint64)
    assert frequent.may_hold(c._extended(np.full(len(second), word), second)).all()
    others = np.array([crc32(f"other{n}".encode()) for n in range(2000)], np.uint64)
    assert frequent.may_hold(c._extended(np.full(len(others), word), others)).mean() < 0.2
