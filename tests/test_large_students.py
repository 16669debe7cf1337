"""Students with very many history rows: pairs are made in many tasks, dossiers written apart, and none is lost."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from revisa.operators import history
from revisa.operators.prepare import HISTORY_COLUMNS, REQUEST_COLUMNS


@pytest.fixture
def term(spark):
    # Made-up rows: student 1 has 40 past requests, some of them equal, student 2 has one, student 3 none.
    past = [(1, f"ZAB{i % 25}" if i % 5 else None, "2020", "1", "QR", "Deferido", None, None, "a.xlsx") for i in range(40)]
    past.append((2, "ZAB1", "2021", "2", "CH", "Negado", None, None, "b.xlsx"))
    current = [(i, nusp, "Nome", "QR", None, None, None, None, None, "C1") for i, nusp in enumerate([1, 1, 2, 3])]
    texts = " string, ".join(REQUEST_COLUMNS[2:]) + " string"
    requests = spark.createDataFrame(current, f"request_id bigint, nusp bigint, {texts}")
    return requests, spark.createDataFrame(past, f"nusp bigint, {' string, '.join(HISTORY_COLUMNS[1:])} string")


@pytest.mark.parametrize("pairs", [history.join_history, history.with_history, history.history_view])
def test_slices_give_the_same_pairs(term, monkeypatch, pairs):
    whole = Counter(map(tuple, pairs(*term).collect()))
    monkeypatch.setattr(history, "SLICE_ROWS", 4)
    assert Counter(map(tuple, pairs(*term).collect())) == whole
    assert sum(whole.values()) == {"join_history": 82, "with_history": 65, "history_view": 81}[pairs.__name__]


def test_history_of_a_large_student_is_dealt_out(term, monkeypatch):
    monkeypatch.setattr(history, "SLICE_ROWS", 4)
    met, dealt = history._dealt(*term)
    rows = Counter((r.nusp, r._slice) for r in dealt.collect())
    assert max(rows.values()) < 20 and rows[2, 0] == 1
    assert Counter(r.nusp for r in met.collect()) == {1: 20, 2: 1, 3: 1}
