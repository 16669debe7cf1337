"""Merging the reports that reviewers made in separate sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.functions import trim_ws
from revisa.operators.decisions import fold_decisions

VERDICT, NOTE = "parecer_servico_graduacao", "observacao_sg"


def reviewer_decisions(events: DataFrame, reviewers: DataFrame) -> DataFrame:
    """What each reviewer decided by their own actions: ``request_id``, ``reviewer``, status and note.

    Names are compared without case and outer white space. Actions without a name are one
    reviewer, null.
    """
    name = F.lower(trim_ws(F.col("reviewer")))
    taken = events.join(reviewers.select("seq", F.when(name != "", name).alias("reviewer")), "seq", "left")
    # The fold keeps the logs of different requests apart; here a log is a reviewer's part of one.
    own = F.struct("request_id", "reviewer").alias("request_id")
    return fold_decisions(taken.select(own, "seq", "action", "value")).select("request_id.*", "status", "justificativa")


def merge_session_reports(base: DataFrame, decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests of ``base`` with what the reports change, and the changes that contradict.

    ``base`` has the verdict and note of every request before any review, ``decided`` comes from
    :func:`reviewer_decisions`. ``changes`` counts the reports that change a request. If all of these
    agree, it takes their verdict and note; otherwise ``conflict`` is true and it keeps its own.
    The second table has each reviewer's verdict and note for the requests in conflict.
    """
    before = base.select("request_id", F.col(VERDICT).alias("_verdict"), F.col(NOTE).alias("_note"))
    changed = decided.where(F.col("status") != P.PENDING).join(before, "request_id").where(
        ~(F.col("status").eqNullSafe(F.col("_verdict")) & F.col("justificativa").eqNullSafe(F.col("_note")))
    )
    pair = F.struct("status", "justificativa")
    found = changed.groupBy("request_id").agg(F.count(F.lit(1)).alias("changes"), F.min(pair).alias("_one"), F.max(pair).alias("_other"))
    conflict = F.coalesce(F.col("_one") != F.col("_other"), F.lit(False))
    agreed = F.col("_one").isNotNull() & ~conflict
    merged = base.join(found, "request_id", "left").select(
        *[
            F.when(agreed, F.col(f"_one.{ {VERDICT: 'status', NOTE: 'justificativa'}[c] }")).otherwise(F.col(c)).alias(c) if c in (VERDICT, NOTE) else c
            for c in base.columns
        ],
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        conflict.alias("conflict"),
    )
    disputed = found.where(conflict).select("request_id")
    return merged, changed.join(disputed, "request_id").select("request_id", "reviewer", F.col("status").alias(VERDICT), F.col("justificativa").alias(NOTE))
