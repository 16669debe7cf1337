"""Decisions carried over by content, names compared across spellings, and reports of whole sheets.

All names, numbers and notes are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from revisa.operators.backlog import review_backlog_by_day
from revisa.operators.carry_over import carry_over_decisions, left_behind
from revisa.operators.conform import MissingColumnsError
from revisa.operators.suggestions import suggest_student_numbers
from revisa.plans.sheet_report import report_from_sheets
from revisa.sources.tables import REQUEST_RAW_COLUMNS

EVENTS = "seq bigint, request_id bigint, action string, value string, logged_at timestamp"


def test_decisions_follow_their_requests(spark):
    first = [(n, 7, "note" if n % 2 else None) for n in range(400)] + [(900, 8, ""), (901, 8, None), (902, 9, "gone")]
    again = [(10_000 + n, *row[1:]) for n, row in enumerate(first[10:402])] + [(20_000, 8, "new")]
    decided = spark.createDataFrame([(r[0], "Deferido SG" if r[0] % 3 else "Pendente", f"n{r[0]}") for r in first],
                                    "request_id bigint, status string, justificativa string")
    first_df = spark.createDataFrame(first, "request_id bigint, nusp bigint, note string")
    again_df = spark.createDataFrame(again, "new_id bigint, nusp bigint, note string").repartition(9)
    carried = carry_over_decisions(first_df, again_df, decided)
    got = {r.new_id: (r.request_id, r.status, r.justificativa) for r in carried.collect()}
    # The n-th copy of each content meets the n-th copy.
    free: dict[tuple, list[int]] = {}
    for request_id, *content in first:
        free.setdefault(tuple(content), []).append(request_id)
    for new_id, *content in again:
        match = free[tuple(content)].pop(0) if free.get(tuple(content)) else None
        expected = (match, "Deferido SG" if match % 3 else "Pendente", f"n{match}") if match is not None else (None, "Pendente", "")
        assert got[new_id] == expected
    assert len(got) == len(again)
    unmatched = {n for ids in free.values() for n in ids if n % 3}
    assert {r.request_id for r in left_behind(carried, decided).collect()} == unmatched and 902 in unmatched


def test_backlog_counts_late_actions_by_their_place_in_the_log(spark):
    start = datetime(2026, 1, 30, 23, 0)
    events = [
        (5, 1, "set_status", "Deferido SG", start),
        # Logged a day later, but an earlier action: changes nothing.
        (4, 1, "set_status", "Indeferido SG", start + timedelta(days=1)),
        (6, 2, "set_status", "Talvez", start),
        (7, 2, "set_status", "Para análise COC.", start + timedelta(days=3)),
        (7, 2, "set_status", "Para análise COC.", start + timedelta(days=3)),
        (8, 1, "set_status", "Pendente", start + timedelta(days=3)),
        (9, 77, "set_status", "Deferido SG", start + timedelta(days=4)),
        (10, 3, "save_note", "x", start),
    ]
    requests = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    got = {(r.day.isoformat(), r.status): r.requests for r in review_backlog_by_day(requests, spark.createDataFrame(events, EVENTS)).collect()}
    pending = [got[day, "Pendente"] for day in ("2026-01-30", "2026-01-31", "2026-02-01", "2026-02-02", "2026-02-03")]
    assert pending == [2, 2, 2, 2, 2] and len(got) == 20
    assert got["2026-02-01", "Deferido SG"] == 1 and got["2026-02-02", "Deferido SG"] == 0
    assert got["2026-02-03", "Para análise COC."] == 1 and not any(n for (_, s), n in got.items() if s == "Indeferido SG")
    assert review_backlog_by_day(requests, spark.createDataFrame([], EVENTS)).collect() == []


def test_suggested_numbers_compare_names_across_spellings(spark):
    requests = [
        ("x1", "JOSÉ  da Silva "), ("100", "josé da silva"), ("100.0", "José da Silva"), ("101", "Jose da Silva"),
        (None, "Ana"), ("5", "ana"), ("6", "ANA"), ("?", "  "), ("?", "NA"), ("7", " "), ("?", "Só Ela"),
    ]
    raw = [(n, "s", n, key, name, *[None] * 7) for n, (key, name) in enumerate(requests)]
    kinds = {"request_id": "bigint", "line_no": "bigint"}
    df = spark.createDataFrame(raw, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in REQUEST_RAW_COLUMNS))
    got = {r.request_id: (r.nome, r.candidates, r.suggested_nusp) for r in suggest_student_numbers(df).collect()}
    assert got == {
        0: ("JOSÉ  da Silva ", 1, 100), 4: ("Ana", 2, None), 7: ("  ", 0, None), 8: (None, 0, None), 10: ("Só Ela", 0, None),
    }


def _sheets(files: dict[str, str]) -> str:
    folder = Path(tempfile.mkdtemp(prefix="revisa-request-sheets-"))
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_gaps_of_all_sheets_stop_the_report_before_it_writes(spark):
    folder = _sheets({"a.csv": "Nome,nusp\nAna,1\n", "b.csv": "Nome,Problema,plano_estudo,plano_presenca,link_requerimento\nBia,QR,,,\n"})
    out = Path(tempfile.mkdtemp(prefix="revisa-sheet-report-")) / "out"
    with pytest.raises(MissingColumnsError, match="a.csv: problema, link_requerimento, plano_estudo, plano_presenca; .*b.csv: nusp$"):
        report_from_sheets(spark, folder, spark.createDataFrame([], EVENTS), str(out), "20260301_0930")
    assert not out.exists()
