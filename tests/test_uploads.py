"""From uploaded files to figures and reports: headers as typed, keys as typed.

All names, numbers and links are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import tempfile
from pathlib import Path

import fixture
import pytest

from revisa.operators import conform, metrics, prepare, report
from revisa.plans.uploads import load_uploads

HISTORY_HEADER = ["Número USP", "Disciplina", " ANO ", "Semestre", "Problema", "Parecer", "Curso"]
REQUEST_HEADER = [
    "N° USP", "Nome", "Problema", "Link para o requerimento", "Plano de estudo", "Plano de presença",
    "Parecer Serviço de Graduação", "observação sg", "Curso",
]


def _csv(header, rows) -> bytes:
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(header)
    w.writerows(["" if v is None else v for v in r] for r in rows)
    return buf.getvalue().encode("utf-8")


def test_upload_validation_names_every_gap(spark):
    root = Path(tempfile.mkdtemp(prefix="revisa-uploads-"))
    (root / "hist").mkdir()
    (root / "req").mkdir()
    (root / "hist" / "h.csv").write_bytes(_csv(["Nº USP", "Disciplina", "Ano", "Semestre", "Problema"], [("1", "A", "2020", "1", "QR")]))
    (root / "req" / "r.csv").write_bytes(_csv(["nusp", "Nome", "Problema", "Link para o requerimento", "Plano de presença"],
                                              [("1", "A", "QR", "x", "y")]))
    up = load_uploads(spark, str(root / "hist"), str(root / "req"))
    with pytest.raises(conform.MissingColumnsError) as err:
        report.prepare_inputs(up.requests, up.history, up.headers)
    message = str(err.value)
    assert "nusp, parecer" in message and "plano_estudo" in message
    assert prepare.REQUEST_COLUMNS[0] == "request_id"


def test_equal_names_in_both_folders_are_told_apart(spark):
    root = Path(tempfile.mkdtemp(prefix="revisa-uploads-"))
    (root / "hist").mkdir()
    (root / "req").mkdir()
    without_problem = [name for name in HISTORY_HEADER if name != "Problema"]
    (root / "hist" / "2026.csv").write_bytes(_csv(without_problem, [("1", "A", "2020", "1", "Aprovado", "EA")]))
    (root / "req" / "2026.csv").write_bytes(_csv(REQUEST_HEADER, [r[3:] for r in fixture.REQUEST_ROWS]))
    up = load_uploads(spark, str(root / "hist"), str(root / "req"))
    with pytest.raises(conform.MissingColumnsError, match="historico sheet 2026.csv: problema$"):
        report.prepare_inputs(up.requests, up.history, up.headers)
