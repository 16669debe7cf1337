"""Golden results on a small hand-built term with odd rows."""

from __future__ import annotations

import fixture
import pytest
from pyspark.sql import functions as F

from revisa.operators import conform, decisions, history, metrics, prepare, report


@pytest.fixture(scope="module")
def term(spark):
    req_raw, hist_raw = fixture.requests(spark), fixture.history(spark)
    return {
        "req_raw": req_raw,
        "hist_raw": hist_raw,
        "req": prepare.prepare_requests(req_raw),
        "req_src": prepare.prepare_requests(req_raw, keep_source=True),
        "hist": prepare.prepare_history(hist_raw),
        "events": fixture.events(spark),
        "headers": fixture.headers(spark),
    }


def test_key_cleaning_and_counts(term):
    counts = {r.source_table: (r.rows_kept, r.rows_dropped) for r in
              prepare.invalid_key_counts(term["hist_raw"], term["req_raw"]).collect()}
    assert counts == {"history": (11, 1), "requests": (6, 2)}
    assert sorted(r.request_id for r in term["req"].collect()) == [0, 2, 3, 4, 5, 6]
    keys = {r.request_id: r.nusp for r in term["req"].collect()}
    assert keys[3] == 1002 and keys[4] == 1003


def test_join_fan_out_and_course_filter(term):
    assert history.join_history(term["req"], term["hist"]).count() == 13
    assert history.with_history(term["req"], term["hist"]).count() == 9
    flags = {r.nusp: r.has_history for r in history.history_flag(term["req"], term["hist"]).collect()}
    assert flags == {1001: True, 1002: True, 1003: False, 1004: False, 1005: True}


def test_headline_figures_keep_the_fan_out(term):
    k = metrics.review_kpis(term["req"], term["hist"]).collect()[0]
    assert (k.requests, k.students, k.students_with_history) == (6, 5, 3)
    assert (k.qr_count, k.ch_count, k.approved, k.denied) == (4, 2, 4, 3)
    assert round(k.history_coverage, 1) == 60.0
    labels = {r.figure: r.label for r in metrics.percent_labels(term["req"], term["hist"]).collect()}
    # 57.1% needs each history row counted once per request of its student; 60.0% would not.
    assert labels == {"history_coverage": "60.0%", "approval_rate": "57.1%"}


def test_top_courses_and_periods(term):
    top = [(r.rank, r.course, r.rows) for r in metrics.top_courses(term["req"], term["hist"]).collect()]
    assert top == [(1, "ZAB0101", 3), (2, "ZEA0202", 2), (3, "ZAZ0404", 1), (4, "ZEB0505", 1), (5, "ZEB0606", 1)]
    periods = [(r.period, r.rows) for r in metrics.period_distribution(term["req"], term["hist"]).collect()]
    assert periods == [("2021/2", 1), ("2022/1", 2), ("2022/2", 2), ("2023/1", 2), ("2023/2", 1), ("nan/1", 1)]


def test_decisions_overlay_and_filter(term):
    folded = decisions.fold_decisions(term["events"])
    defaults = {r.request_id: (r.status, r.justificativa)
                for r in decisions.default_decisions(term["req"], folded).collect()}
    assert defaults == {
        0: ("Indeferido SG", "ok"),
        2: ("Deferido SG", ""),
        3: ("Pendente", ""),
        4: ("Para análise COC.", ""),
        5: ("Pendente", ""),
        6: ("Pendente", ""),
    }
    full = report.full_report(term["req_src"], term["headers"], folded)
    rows = {r.request_id: (r.parecer_servico_graduacao, r.observacao_sg) for r in full.collect()}
    assert rows == {
        0: ("Indeferido SG", "ok"),
        2: ("Deferido SG", ""),
        3: ("Indeferido SG", "fora do prazo"),
        4: ("Para análise COC.", ""),
        5: (None, None),
        6: ("indeferido sg", None),
    }
    kept = sorted(r.request_id for r in decisions.not_rejected(full).collect())
    assert kept == [2, 4, 5, 6]
    again = decisions.apply_decisions(full, folded)
    assert sorted(again.collect()) == sorted(full.collect())


def test_column_widths(term):
    full = report.full_report(term["req_src"], term["headers"], decisions.fold_decisions(term["events"]))
    widths = [r.width for r in report.column_widths(full.drop("curso").withColumn("curso", F.lit("EA")))
              .orderBy("position").collect()]
    assert widths[:8] == [6, 15, 16, 25, 25, 25, 30, 15]


def test_headers_conform_and_validate(spark):
    hdr = fixture.headers(
        spark,
        [
            ("a", "requerimentos", ["Nome", "Nome completo", "Nº USP", "problema"]),
            ("b", "historico", ["NUSP", "disciplina", "ano", "semestre", "problema", "parecer"]),
        ],
    )
    names = {(r.source_file, r.position): r.output_name for r in conform.conform_columns(hdr).collect()}
    assert names[("a", 1)] == "Nome completo" and names[("a", 2)] == "Nome completo_2"
    assert names[("a", 3)] == "Nº USP"
    gaps = sorted((r.source_file, r.missing_column) for r in conform.require_columns(hdr).collect())
    assert gaps == [("a", "link_requerimento"), ("a", "nusp"), ("a", "plano_estudo"), ("a", "plano_presenca")]
    loaded = spark.createDataFrame([("a", "requerimentos")], "source_file string, kind string")
    with pytest.raises(conform.MissingColumnsError, match="nusp, link_requerimento, plano_estudo, plano_presenca"):
        conform.validate_loaded_sheets(hdr, loaded)


def test_empty_inputs_give_zeros(spark, term):
    empty_req = term["req"].limit(0)
    k = metrics.review_kpis(empty_req, term["hist"]).collect()[0]
    assert tuple(k) == (0, 0, 0, 0.0, 0, 0, 0, 0, 0.0)
    assert metrics.top_courses(empty_req, term["hist"]).count() == 0
    k = metrics.review_kpis(term["req"], term["hist"].limit(0)).collect()[0]
    assert (k.requests, k.students_with_history, k.approval_rate) == (6, 0, 0.0)
