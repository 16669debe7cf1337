"""Cells, headers, files and caches at the edges."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from revisa.functions.keys import clean_key
from revisa.operators.conform import conform_columns
from revisa.operators.decisions import upsert_decisions
from revisa.operators.metrics import approval_rate
from revisa.plans import jobs


def _folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="revisa-edge-"))


def test_numbers_before_unusual_line_ends(spark):
    cells = ["1001\u2028", "1001\u2029", "1001\u0085", "1001.5\u2028", "1001\n"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(clean_key(F.col("c")).alias("k"))
    assert [r.k for r in rows.collect()] == [1001] * len(cells)


def test_repeated_headers_get_different_names(spark):
    rows = [("s.csv", "requerimentos", ["Obs", "Obs", "Obs_2", "OBS"])]
    headers = spark.createDataFrame(rows, "source_file string, kind string, header array<string>")
    named = conform_columns(headers).orderBy("position").collect()
    assert [r.output_name for r in named] == ["Obs", "Obs_2", "Obs_2_2", "OBS_3"]


def test_percentages_divide_first(spark):
    requests = spark.createDataFrame([(1, 1)], "request_id bigint, nusp bigint")
    verdicts = ["Aprovado"] * 23 + ["Negado"] * 57
    columns = "nusp_historico bigint, disciplina_historico string, problema_historico string, parecer_historico string"
    history = spark.createDataFrame([(1, "ABC", "QR", v) for v in verdicts], columns)
    history = history.withColumn("nusp", F.col("nusp_historico"))
    assert approval_rate(requests, history).first().label == "28.7%"


def test_exports_leave_nothing_cached(spark, small_dir):
    spark.catalog.clearCache()
    jobs.sink_xlsx(spark, small_dir).count()
    jobs.export_reports(spark, small_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_merging_again_changes_nothing_and_late_actions_take_their_place(spark):
    saved = [(1, "Deferido SG", "ok"), (2, "Indeferido SG", "não"), (4, "Talvez", "x")]
    saved = spark.createDataFrame(saved, "request_id bigint, status string, justificativa string")
    log = [(2, 5, "set_status", "Pendente"), (3, 6, "save_note", "x"), (3, 7, "set_status", "Deferido SG")]
    late = [*log, log[0], (2, 4, "set_status", "Deferido SG"), (1, 9, "save_note", "novo")]
    schema = "request_id bigint, seq bigint, action string, value string"

    def merged(actions: list) -> dict:
        rows = upsert_decisions(saved, spark.createDataFrame(actions, schema)).collect()
        return {r.request_id: (r.status, r.justificativa) for r in rows}

    first = {1: ("Deferido SG", "ok"), 2: ("Pendente", ""), 3: ("Deferido SG", ""), 4: ("Pendente", "")}
    assert merged(log) == merged(log + log) == first
    assert merged(late) == first | {1: ("Deferido SG", "novo")}
