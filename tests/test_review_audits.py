"""Status history and reviewer workload of a small, hand-written action log."""

from __future__ import annotations

from datetime import datetime

from revisa.operators import quality
from revisa.plans import jobs

LOG = [
    (5, 1, "set_status", "Indeferido SG", 4),
    (1, 1, "save_note", "x", 0),
    (2, 1, "set_status", "Pendente", 1),
    (3, 1, "set_status", "Deferido SG", 2),
    (3, 1, "set_status", "Deferido SG", 2),
    (4, 1, "set_status", "Deferido SG", 3),
    (6, 2, "set_status", "Deferido SG", 5),
    (7, 2, "set_status", "Talvez", 6),
]
REVIEWERS = [(1, "Ana "), (2, "ana"), (3, "Rui"), (5, "ANA"), (6, " "), (99, "Eva")]


def _log(spark):
    rows = [(*row, datetime(2026, 1, 5, hour)) for *row, hour in LOG]
    return spark.createDataFrame(rows, "seq bigint, request_id bigint, action string, value string, logged_at timestamp")


def test_decision_history(spark):
    rows = quality.decision_history(_log(spark)).orderBy("request_id", "position").collect()
    assert [tuple(r)[:4] for r in rows] == [
        (1, 1, "Deferido SG", 3),
        (1, 2, "Indeferido SG", 5),
        (2, 1, "Deferido SG", 6),
        (2, 2, "Pendente", 7),
    ]


def test_reviewer_workload(spark):
    reviewers = spark.createDataFrame(REVIEWERS, "seq bigint, reviewer string")
    rows = {r.reviewer: tuple(r)[1:] for r in quality.reviewer_workload(_log(spark), reviewers).collect()}
    assert rows == {"ana": (3, 1, 1, 4.0), "rui": (1, 1, 0, None), None: (3, 2, 0, None)}


def test_requests_by_programme_add_up(spark, small_dir):
    total = jobs.request_count(spark, small_dir).first()[0]
    assert sum(r.requests for r in jobs.requests_by_programme(spark, small_dir).collect()) == total


def test_lookup_of_a_chosen_student(spark, small_dir):
    nusp = jobs.student_roster(spark, small_dir).first().nusp
    assert {r.nusp for r in jobs.student_requests(spark, small_dir, nusp).collect()} == {nusp}
