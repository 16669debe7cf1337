"""Decisions that follow their requests into a second upload of the same sheets.

Positions and ids change from upload to upload, so requests are recognised by content: all
prepared columns but the id. Copies are told apart by their order: the first copy of one
upload is the first copy of the other. Contents are compared by their SHA-256, so the shuffles
carry short keys instead of long notes, and copies are numbered in parts (see
:func:`revisa.operators.ordering.number_within`), so that a content that a third of all requests
share is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.operators.ordering import number_within


def _numbered(requests: DataFrame, id_column: str) -> DataFrame:
    """``content``, ``copy`` and the id of every request."""
    # Null fields are left out of the text, so they differ from empty ones.
    content = F.sha2(F.to_json(F.struct(*sorted(c for c in requests.columns if c != id_column))), 256)
    return number_within(requests.select(content.alias("content"), id_column), "content", id_column, "copy")


def carry_over_decisions(requests: DataFrame, again: DataFrame, decisions: DataFrame, id_column: str = "new_id") -> DataFrame:
    """The decision of every request of a second upload, ``again``.

    ``requests`` is the first upload, with ``request_id``; the other columns of both have the same
    names. ``decisions`` has one row for each request of the first upload. Returns ``id_column``, the
    ``request_id`` of the request's match or null, ``status`` and ``justificativa``. Requests without a
    match are pending.
    """
    earlier = _numbered(requests, "request_id")
    matched = _numbered(again, id_column).join(earlier, ["content", "copy"], "left")
    return matched.join(decisions, "request_id", "left").select(
        id_column,
        "request_id",
        F.coalesce("status", F.lit(P.PENDING)).alias("status"),
        F.coalesce("justificativa", F.lit("")).alias("justificativa"),
    )


def left_behind(carried: DataFrame, decisions: DataFrame) -> DataFrame:
    """The non-pending ``decisions`` whose request has no match in the second upload."""
    return decisions.where(F.col("status") != P.PENDING).join(carried.where("request_id IS NOT NULL"), "request_id", "left_anti")
