"""Verdict classes, display labels, period labels and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisa import profile as P


def _contains_any(lowered: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w)
    return cond


def classify_verdict(
    verdict: Column,
    denial_words: tuple[str, ...] = P.DENIAL_WORDS,
    approval_words: tuple[str, ...] = P.APPROVAL_WORDS,
) -> Column:
    """``denied`` / ``approved`` / ``undecided`` by substring rules on the lower-cased text.

    Denial is tested first ("indeferido" contains "deferido"); null is undecided.
    """
    lowered = F.lower(verdict)
    return (
        F.when(_contains_any(lowered, denial_words), F.lit(P.DENIED))
        .when(_contains_any(lowered, approval_words), F.lit(P.APPROVED))
        .otherwise(F.lit(P.UNDECIDED))
    )


def problem_upper_is(problem: Column, code: str) -> Column:
    """True when the type upper-cases to exactly ``code`` (no trimming); false for null."""
    return F.coalesce(F.upper(problem) == F.lit(code), F.lit(False))


def problem_label(problem: Column) -> Column:
    """Display label of a request type: QR and CH in any case get their names."""
    upper = F.upper(problem)
    return (
        F.when(problem.isNull(), F.lit(P.PROBLEM_LABEL_MISSING))
        .when(upper == F.lit(P.QR), F.lit(P.PROBLEM_LABEL_QR))
        .when(upper == F.lit(P.CH), F.lit(P.PROBLEM_LABEL_CH))
        .otherwise(F.concat(F.lit(P.PROBLEM_LABEL_OTHER_MARK + " "), problem))
    )


def verdict_label(verdict: Column) -> Column:
    """Display label of a past verdict: a mark for its class, then the text unchanged."""
    cls = classify_verdict(verdict)
    mark = (
        F.when(cls == F.lit(P.DENIED), F.lit(P.VERDICT_MARK_DENIED))
        .when(cls == F.lit(P.APPROVED), F.lit(P.VERDICT_MARK_APPROVED))
        .otherwise(F.lit(P.VERDICT_MARK_UNDECIDED))
    )
    return F.when(verdict.isNull(), F.lit(P.VERDICT_LABEL_MISSING)).otherwise(
        F.concat(mark, F.lit(" "), verdict)
    )


def period_part(part: Column) -> Column:
    """One part of a period label: one trailing ``.0`` removed, null as ``nan``."""
    stripped = F.when(
        part.endswith(".0"), F.substring(part, F.lit(1), F.length(part) - 2)
    ).otherwise(part)
    return F.coalesce(stripped, F.lit("nan"))


def period_key(year: Column, semester: Column) -> Column:
    """``{year}/{semester}`` label of a past request, e.g. ``2023/1`` or ``nan/1``."""
    return F.concat(period_part(year), F.lit("/"), period_part(semester))


def percent_label(value: Column) -> Column:
    """A percentage as text with one decimal (round half to even) and ``%``."""
    return F.concat(F.call_function("format_number", value, F.lit("0.0")), F.lit("%"))
