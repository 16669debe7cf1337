"""Reports of single reviewers merged into one. All names and notes are made up for the tests."""

from __future__ import annotations

from compare import as_bag
from pyspark.sql import functions as F

from revisa.operators.session_reports import merge_session_reports, reviewer_decisions
from revisa.plans import jobs


def test_reports_agree_differ_or_change_nothing(spark):
    base = [(1, "", ""), (2, None, None), (3, "Deferido SG", "ok"), (4, "", ""), (5, "Indeferido SG", ""), (6, "", "")]
    base = spark.createDataFrame(base, "request_id bigint, parecer_servico_graduacao string, observacao_sg string")
    ana, bia = "Ana", " ANA "
    log = [
        (1, 1, "set_status", "Deferido SG", ana), (2, 1, "save_note", "boa", bia), (3, 1, "set_status", "Deferido SG", "Caio"),
        (4, 2, "set_status", "Indeferido SG", ana), (5, 2, "set_status", "Indeferido SG", None),
        (6, 3, "set_status", "Deferido SG", ana), (7, 3, "save_note", "ok", ana),
        (8, 4, "set_status", "Deferido SG", ana), (9, 4, "set_status", "Pendente", ana), (10, 4, "save_note", "tarde", "Caio"),
        (11, 5, "set_status", "Indeferido SG", ""), (12, 99, "set_status", "Deferido SG", ana),
    ]
    events = spark.createDataFrame([r[:4] for r in log] + [log[0][:4]], "seq bigint, request_id bigint, action string, value string")
    reviewers = spark.createDataFrame([(r[0], r[4]) for r in log if r[4] is not None], "seq bigint, reviewer string")
    merged, disputed = merge_session_reports(base, reviewer_decisions(events.distinct(), reviewers))
    assert {r.request_id: tuple(r)[1:] for r in merged.collect()} == {
        1: ("", "", 2, True),
        2: ("Indeferido SG", "", 2, False),
        3: ("Deferido SG", "ok", 0, False),
        4: ("", "", 0, False),
        5: ("Indeferido SG", "", 0, False),
        6: ("", "", 0, False),
    }
    assert {tuple(r) for r in disputed.collect()} == {(1, "ana", "Deferido SG", "boa"), (1, "caio", "Deferido SG", "")}


def test_requests_of_one_reviewer_are_as_decided(spark, small_dir):
    merged = jobs.merge_session_reports(spark, small_dir)
    reviewers = spark.read.parquet(f"{small_dir}/action_reviewers.parquet")
    events = spark.read.parquet(f"{small_dir}/review_events.parquet")
    hands = events.join(reviewers, "seq", "left").groupBy("request_id").agg(
        F.count_distinct(F.coalesce(F.lower(F.trim("reviewer")), F.lit(""))).alias("hands")
    )
    single = hands.where("hands = 1").select("request_id")
    report = jobs.apply_decisions(spark, small_dir)
    got = merged.join(single, "request_id").select(*report.columns).collect()
    assert got and as_bag(got) == as_bag(report.join(single, "request_id").collect())
