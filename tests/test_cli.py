"""The command-line review run writes every output and prints the figures."""

from __future__ import annotations

import tempfile
from pathlib import Path

from revisa.__main__ import main


def test_cli_runs_a_session(spark, small_dir, capsys):
    out = Path(tempfile.mkdtemp(prefix="revisa-cli-")) / "run"
    main([small_dir, str(out), "--timestamp", "20260303_0800"])
    printed = capsys.readouterr().out
    assert "requests" in printed and "approval_rate" in printed
    assert {p.name for p in out.iterdir()} >= {"prepared", "top_courses", "period_distribution", "decisions", "dossiers", "reports"}
    assert (out / "reports" / "relatorio_completo_pareceres_20260303_0800").is_dir()
