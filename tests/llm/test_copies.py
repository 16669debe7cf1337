"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from revisa.llm import exact_copies, near_copies, repeats
from revisa.llm.exact_copies import drop_exact_copies, group_exact_copies
from revisa.llm.graph import components
from revisa.llm.near_copies import drop_near_copies, group_near_copies
from revisa.llm.repeats import MOST_ALIKE, merge_runs, front_code, remove_repeats, _KEY

ODD = [None, "", " \t\n", "one", "One", "one two", "a" * 5000, "a" * 4000, "é" * 300, "x y " * 700]


def test_exact_copies_of_odd_texts(corpus):
    texts = [*ODD, "one  two ", "o n e", None]
    rows = {r.doc_id: r for r in group_exact_copies(corpus(texts)).collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for n, text in enumerate(texts):
        group = [k for k, other in enumerate(bare) if other == bare[n]]
        keep = min(group, key=lambda k: (-len(texts[k] or ""), k))
        digest = hashlib.sha256(bare[n].encode()).hexdigest()
        assert tuple(rows[n]) == (n, keep, len(group), n == keep, digest)


def test_different_chunks_never_share_an_identifier(corpus, monkeypatch):
    # One byte cannot tell 700 texts apart; half of the texts are too rare to be broadcast.
    monkeypatch.setattr(exact_copies, "IDENTIFIER_BYTES", (1, 32))
    monkeypatch.setattr(exact_copies, "COMMON_SHARE", 0.002)
    texts = [f"text {k}" for k in range(700)] + ["text 7"] * 300 + [f"text {k}" for k in range(0, 700, 100)]
    rows = {r.doc_id: (r.keep_id, r.group_size) for r in group_exact_copies(corpus(texts)).collect()}
    sizes = {text: texts.count(text) for text in set(texts)}
    assert rows == {n: (texts.index(text), sizes[text]) for n, text in enumerate(texts)}


def test_long_texts_share_chunks_but_not_recipes(corpus):
    choose = random.Random(5)
    long = " ".join(str(choose.random()) for _ in range(8000))
    texts = [long, long + "!", "!" + long, long.replace(" ", "\n"), long[: len(long) // 2]]
    digests = [exact_copies.chunk_digests(exact_copies._without_space(t.encode())) for t in texts]
    assert len(digests[0]) > 9 and len(set(digests[0]) & set(digests[2])) > len(digests[0]) // 2
    assert {r.doc_id: r.keep_id for r in group_exact_copies(corpus(texts)).collect()} == {0: 0, 1: 1, 2: 2, 3: 0, 4: 4}


def test_dropping_exact_copies_keeps_columns_and_one_row(corpus):
    docs = corpus([(1, "same"), (1, "same"), (2, "same"), (3, None), (None, "other")])
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.where("text is not null").collect()) == [(0, "other"), (1, "same")]


def test_no_documents(corpus):
    empty = corpus([])
    assert group_exact_copies(empty).count() == 0
    assert group_near_copies(empty).count() == 0
    assert remove_repeats(empty).count() == 0


def _near_by_brute_force(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_brute_force(corpus, stored_texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    choose = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    passage = choose.choices(words, k=60)
    texts = [*stored_texts[:80], *((1000 + k, t) for k, t in enumerate(ODD))]
    base = choose.choices(words, k=200)
    for k in range(40):  # near copies of one text, most of them linked only through others
        changed = list(base)
        for _ in range(k % 9):
            changed[choose.randrange(len(changed))] = choose.choice(words)
        texts.append((2000 + k, " ".join(changed)))
    for k in range(20):  # texts that share a passage only
        texts.append((3000 + k, " ".join(choose.choices(words, k=100) + passage)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(corpus(texts), 4, 85).collect()}
    assert found == _near_by_brute_force(texts, 4, 85)


def test_sketches_differ_in_no_more_bits_than_sets():
    choose = np.random.default_rng(3)
    for size in (0, 1, 40, 5000):
        a, b = (np.unique(choose.integers(0, 2 * size + 1, size)) << 20 for _ in range(2))
        bits = sum(int(x).bit_count() for x in (near_copies.sketch(a) ^ near_copies.sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_dropping_near_copies_keeps_the_smallest_id(corpus):
    text = " ".join(f"w{k}" for k in range(100))
    docs = corpus([(5, text), (3, text + " more"), (9, "else"), (10, None), (11, None)])
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [3, 9, 10, 11]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("most_alike", [MOST_ALIKE, 4])
def test_repeats_equal_brute_force(corpus, stored_texts, most_alike):
    texts = [*stored_texts[:60], *((5000 + k, t) for k, t in enumerate(ODD)), (6000, "a" * 99), (6001, "ab" * 150)]
    # One phrase with different surroundings, a few of them shared.
    choose = random.Random(4)
    around = ["".join(choose.choices("abcdefgh ", k=90)) for _ in range(12)]
    texts += [(7000 + k, choose.choice(around) + "a phrase that very many documents share" + choose.choice(around)) for k in range(60)]
    seen, expected = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if (string := data[start : start + 100]) in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected[i] = (len(data), sum(gone), runs, kept)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(corpus(texts), most_alike).collect()}
    assert found == expected


def test_repeated_strings_are_compared_byte_by_byte(monkeypatch):
    choose = random.Random(4)
    passage, other = (bytes(choose.choices(b"abcdef ", k=400)) for _ in range(2))
    data = np.frombuffer(passage + other + passage, np.uint8)
    at, near, far = repeats.anchors(data)
    keys, ids = repeats._contexts(data, at, near, far), np.zeros(len(at), np.int64)
    found = repeats.compare_strings(keys, ids, at)
    assert found[1].min() == 800 and found[2].max() == 1200
    monkeypatch.setattr(repeats, "_WIDE_BYTES", np.zeros(256, np.uint64))  # every string has the same hash
    assert all(np.array_equal(a, b) for a, b in zip(found, repeats.compare_strings(keys, ids, at)))


def test_merged_runs_are_sorted_and_know_shared_prefixes():
    choose = np.random.default_rng(2)
    runs = [np.unique(choose.integers(0, 3, (n, _KEY), dtype=np.uint8) * (np.arange(_KEY) < 6), axis=0) for n in (9, 1, 30, 17, 4)]
    merged = [(key, shared) for key, _, shared in merge_runs([front_code(r.astype(np.uint8)) for r in runs])]
    assert [key for key, _ in merged] == sorted(row.astype(np.uint8).tobytes() for run in runs for row in run)
    for (before, _), (key, shared) in zip(merged, merged[1:]):
        same = next((k for k in range(_KEY) if before[k] != key[k]), _KEY)
        assert shared == same
