"""Plan checks: the core jobs stay on the JVM, prune columns and never build the fan-out."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from revisa.operators import prepare, terms
from revisa.plans import jobs
from revisa.sources.tables import ReviewTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CORE_JOBS = [
    "review_kpis", "top_courses", "period_distribution", "approval_rate_by_course", "student_history_summary",
    "fold_decisions", "default_decisions", "apply_decisions", "not_rejected", "upsert_decisions",
    "student_dossiers", "history_view", "join_history", "column_widths", "decision_event_audit",
    "file_quality_report", "conform_columns", "unweighted_kpis", "approx_distinct_students",
]


def explain(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def tree(plan: str) -> list[tuple[int, str]]:
    """(indent, node name) of each line of the plan tree, in order."""
    nodes = []
    for line in plan.splitlines():
        if line.startswith("== Physical Plan"):
            continue
        if not line.strip() or line.startswith("("):
            break
        name = line.lstrip(" :+-")
        nodes.append((len(line) - len(name), name.split(" ")[0]))
    return nodes


def children(nodes, index):
    indent = nodes[index][0]
    found = []
    for ind, name in nodes[index + 1:]:
        if ind <= indent:
            break
        if ind == indent + 3:
            found.append(name)
    return found


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_jobs_run_no_python(spark, small_dir, name):
    plan = explain(getattr(jobs, name)(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_figures_read_only_the_columns_they_use(spark, small_dir):
    schemas = " ".join(re.findall(r"ReadSchema: (struct<[^\n]*>)", explain(jobs.review_kpis(spark, small_dir))))
    assert "numero_usp" in schemas and "n_usp" in schemas
    assert "observacoes" not in schemas and "link_requerimento" not in schemas and "curso" not in schemas


def test_figures_join_two_per_student_aggregates(spark, small_dir):
    nodes = tree(explain(jobs.review_kpis(spark, small_dir)))
    joins = [i for i, (_, name) in enumerate(nodes) if name.endswith("Join")]
    assert len(joins) == 1
    passthrough = {"Exchange", "BroadcastExchange", "AQEShuffleRead", "ShuffleQueryStage", "BroadcastQueryStage"}
    heads = []
    for i in range(joins[0] + 1, len(nodes)):
        indent, name = nodes[i]
        if indent == nodes[joins[0]][0] + 3:
            j = i
            while nodes[j][1] in passthrough:
                j += 1
            heads.append(nodes[j][1])
    # Each side is one row per student, never the raw history rows.
    assert heads == ["HashAggregate", "HashAggregate"]


def test_history_rows_are_dealt_out_before_copies_are_counted(spark, small_dir):
    names = [name for _, name in tree(explain(jobs.duplicate_history_rows(spark, small_dir)))]
    assert "HashAggregate" in names and "HashAggregate" not in names[names.index("Exchange"):]


def test_sheets_are_compared_in_one_pass_over_history(spark, small_dir):
    history = prepare.prepare_history(ReviewTables(spark, small_dir).history)
    plan = explain(terms.mark_replaced(history, ReviewTables(spark, small_dir).headers))
    names = [name for _, name in tree(plan)]
    assert names.count("Scan") == 2 and names.count("Exchange") == 1


def test_dossiers_write_repeats_out_after_all_joins(spark, small_dir):
    lines = explain(jobs.student_dossiers(spark, small_dir), "simple").splitlines()
    repeats = [i for i, line in enumerate(lines) if "array_repeat" in line]
    assert repeats and max(repeats) < min(i for i, line in enumerate(lines) if "Join" in line)
