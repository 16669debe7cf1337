"""The history by term: figures of past terms, one consolidated history, and clashing courses.

A row's term is its year/semester label such as ``2023/1``, also if the sheet says ``1º``. Rows
with another label have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.functions import period_key, trim_ws
from revisa.operators import metrics

#: The student number typed for students whose number was unknown.
UNKNOWN_STUDENT = 9_000_000


def term_of(year: Column, semester: Column) -> Column:
    """The term of a past request, null without a proper one."""
    label = F.regexp_replace(period_key(year, semester), "º\\z", "")
    return F.when(label.rlike(r"^[0-9]{4}/[12]\z"), label)


def with_term(history: DataFrame) -> DataFrame:
    return history.withColumn("term", term_of(F.col("Ano_historico"), F.col("Semestre_historico")))


def kpis_by_term(history: DataFrame) -> DataFrame:
    """The headline figures of every past term, had it been reviewed against the terms before it.

    History is reduced to one row for each student and term, over which running sums give what
    was known before. So a student with very many rows is no more than a row for each term.
    """
    rows = with_term(history).where(F.col("term").isNotNull())
    usable = metrics.history_figures(rows.where(F.col("disciplina_historico").isNotNull()), "nusp", "term")
    terms = rows.groupBy("nusp", "term").agg(F.count(F.lit(1)).alias("m")).join(usable, ["nusp", "term"], "left")
    before = Window.partitionBy("nusp").orderBy("term").rowsBetween(Window.unboundedPreceding, -1)
    # Null where no earlier row names a course, as for a student without history.
    known = terms.select("nusp", "term", "m", *[F.sum(c).over(before).alias(c) for c in ("n", "qr", "ch", "a", "d")])
    return metrics.kpis_of_students(known.groupBy("term"))


def _with_request_keys(history: DataFrame) -> tuple[DataFrame, list[str], Column]:
    """``history`` with the columns that name a past request, their names, and whether they name one."""

    def folded(name: str) -> Column:
        return F.lower(trim_ws(F.col(name)))

    keyed = with_term(history).withColumns({"_course": folded("disciplina_historico"), "_type": folded("problema_historico")})
    comparable = F.col("term").isNotNull() & F.col("_course").isNotNull() & F.col("_type").isNotNull() & (F.col("nusp") != UNKNOWN_STUDENT)
    return keyed, ["nusp", "term", "_course", "_type"], comparable


def mark_replaced(history: DataFrame, headers: DataFrame) -> DataFrame:
    """The rows that name a past request, with the later sheet that replaced them as ``replaced_by``.

    Rows name the same past request if student, term, course and type agree, whatever the case and
    outer white space of the texts. Of these, only the rows of the sheet uploaded last stay, equal
    ones once; their ``replaced_by`` is null. Sheets missing in ``headers`` count as oldest.
    """
    keyed, key, comparable = _with_request_keys(history)
    uploads = headers.select("source_file", F.coalesce(F.unix_micros("uploaded_at"), F.lit(-(2**63))).alias("_at"))
    rows = keyed.where(comparable).join(uploads, "source_file", "left").withColumn("_at", F.coalesce("_at", F.lit(-(2**63))))
    # Rows move and are sorted once: by request, then by content, which serves both windows.
    equal = Window.partitionBy(*key, *[c for c in history.columns if c not in key]).orderBy("_at")
    rows = rows.repartition(*key).withColumn("_copy", F.row_number().over(equal))
    latest = F.max(F.struct("_at", "source_file")).over(Window.partitionBy(*key))["source_file"]
    rows = rows.withColumn("_latest", latest).withColumn("replaced_by", F.when(F.col("source_file") != F.col("_latest"), F.col("_latest")))
    return rows.where(F.col("replaced_by").isNotNull() | (F.col("_copy") == 1)).select(*history.columns, "replaced_by")


def consolidate_history(history: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One history from all sheets, and the rows that a later sheet replaced.

    ``marked`` comes from :func:`mark_replaced`. Rows that cannot be told apart like there all stay:
    those without term, course or type, and those of unknown students. Replaced rows keep their
    column ``replaced_by``.
    """
    keyed, _, comparable = _with_request_keys(history)
    kept = marked.where(F.col("replaced_by").isNull()).select(*history.columns)
    return kept.unionByName(keyed.where(~comparable).select(*history.columns)), marked.where(F.col("replaced_by").isNotNull())


def clashing_courses(history: DataFrame) -> DataFrame:
    """Pairs of courses for which the same student reported timetable clashes in one term.

    ``students`` and ``terms`` count in how many of them the pair occurs, ``last_term`` is the latest.
    Students have few courses in a term; unknown students, who would pair everything, are left out.
    """
    course = F.upper(trim_ws(F.col("disciplina_historico")))
    clashes = with_term(history).where((F.upper("problema_historico") == P.CH) & (F.col("nusp") != UNKNOWN_STUDENT) & F.col("term").isNotNull())
    taken = clashes.select("nusp", "term", course.alias("course")).where("course != ''").distinct()
    pairs = taken.withColumnRenamed("course", "course_a").join(taken.withColumnRenamed("course", "course_b"), ["nusp", "term"]).where("course_a < course_b")
    return pairs.groupBy("course_a", "course_b").agg(
        F.count_distinct("nusp").alias("students"), F.count_distinct("term").alias("terms"), F.max("term").alias("last_term")
    )
