"""Headline figures, breakdowns and rankings over the request/history pairs.

The pairs are the many-to-many join of requests to history, so one history row
counts once per current request of its student. Materialising that join is
quadratic in a student's rows, and one placeholder student number can hold a tenth
of all history. These jobs never build it: history is aggregated per student (and
per breakdown key) with map-side partial aggregation, each student's figures are
multiplied by the student's number of current requests (the weight), and only then
summed. Both sides of the one join are then at most one row per student and key,
so the join is neither quadratic nor skewed, and the answers equal the fan-out's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.functions import classify_verdict, percent_label, period_key, problem_label, problem_upper_is


def _rate(approved: Column, denied: Column) -> Column:
    """approved / (approved + denied) x 100, or 0.0 when nothing is decided."""
    return F.coalesce(F.try_divide(approved.cast("double"), approved + denied) * 100.0, F.lit(0.0))


def request_weights(requests: DataFrame) -> DataFrame:
    """Per current student, the number of current requests (``m``)."""
    return requests.groupBy("nusp").agg(F.count(F.lit(1)).alias("m"))


def _usable(history: DataFrame) -> DataFrame:
    return history.where(F.col("disciplina_historico").isNotNull())


def history_figures(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Usable history rows and their QR, CH, approved and denied counts for each of ``keys``."""
    verdict = classify_verdict(F.col("parecer_historico"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(problem_upper_is(F.col("problema_historico"), P.QR)).alias("qr"),
        F.count_if(problem_upper_is(F.col("problema_historico"), P.CH)).alias("ch"),
        F.count_if(verdict == F.lit(P.APPROVED)).alias("a"),
        F.count_if(verdict == F.lit(P.DENIED)).alias("d"),
    )


def request_count(requests: DataFrame) -> DataFrame:
    """Number of prepared requests, repeats included."""
    return requests.agg(F.count(F.lit(1)).alias("requests"))


def history_figures_per_student(history: DataFrame) -> DataFrame:
    """Per student: usable history rows and their QR, CH, approved and denied counts."""
    return history_figures(_usable(history), "nusp")


def review_kpis(requests: DataFrame, history: DataFrame) -> DataFrame:
    """One row of headline figures over requests and request/history pairs.

    One aggregate over (students left join their history figures): both sides are
    one row per student, so the pairs are counted without being built.
    """
    return kpis_from_weights(request_weights(requests), history_figures_per_student(history))


def kpis_from_weights(weights: DataFrame, per_student_history: DataFrame) -> DataFrame:
    """Headline figures from per-student request counts ``(nusp, m)`` and history figures."""
    return kpis_of_students(weights.join(per_student_history, "nusp", "left").groupBy())


def kpis_of_students(students: GroupedData) -> DataFrame:
    """Headline figures of each group of students, from their request counts and history figures."""

    def weighted(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c) * F.col("m")), F.lit(0)).cast("bigint")

    figures = students.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("students"),
        F.count("n").alias("students_with_history"),
        weighted("qr").alias("qr_count"),
        weighted("ch").alias("ch_count"),
        weighted("a").alias("approved"),
        weighted("d").alias("denied"),
    )
    return figures.select(
        *figures.columns[:-7],
        "requests",
        "students",
        "students_with_history",
        F.coalesce(
            F.try_divide(F.col("students_with_history").cast("double"), F.col("students")) * 100.0, F.lit(0.0)
        ).alias("history_coverage"),
        "qr_count",
        "ch_count",
        "approved",
        "denied",
        _rate(F.col("approved"), F.col("denied")).alias("approval_rate"),
    )


def distinct_students(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct current students, and those with usable history (exact)."""
    k = review_kpis(requests, history)
    return k.select("students", "students_with_history")


def history_coverage(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Share of current students with usable history, as a percentage and label."""
    k = review_kpis(requests, history)
    return k.select(F.col("history_coverage").alias("coverage"), percent_label(F.col("history_coverage")).alias("label"))


def problem_counts(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs whose past type upper-cases to exactly QR and CH."""
    return review_kpis(requests, history).select("qr_count", "ch_count")


def approval_rate(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Approved and denied pairs, the approval rate and its label."""
    k = review_kpis(requests, history)
    return k.select("approved", "denied", "approval_rate", percent_label(F.col("approval_rate")).alias("label"))


def percent_labels(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The two headline percentages as rows, each with its one-decimal label."""
    k = review_kpis(requests, history)
    rows = k.select(
        F.explode(
            F.array(
                F.struct(F.lit("history_coverage").alias("figure"), F.col("history_coverage").alias("value")),
                F.struct(F.lit("approval_rate").alias("figure"), F.col("approval_rate").alias("value")),
            )
        ).alias("r")
    ).select("r.figure", "r.value")
    return rows.withColumn("label", percent_label(F.col("value")))


def _breakdown(requests: DataFrame, history: DataFrame, key: Column, name: str) -> DataFrame:
    hist = _usable(history).withColumn(name, key)
    per = history_figures(hist, "nusp", name).join(request_weights(requests), "nusp", "inner")
    return per.groupBy(name).agg(
        F.sum(F.col("n") * F.col("m")).cast("bigint").alias("rows"),
        F.sum(F.col("a") * F.col("m")).cast("bigint").alias("approved"),
        F.sum(F.col("d") * F.col("m")).cast("bigint").alias("denied"),
    ).withColumn("approval_rate", _rate(F.col("approved"), F.col("denied")))


def approval_rate_by_course(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Approval counts and rate per course (exact text) over the pairs."""
    return _breakdown(requests, history, F.col("disciplina_historico"), "course")


def approval_rate_by_period(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Approval counts and rate per year/semester label over the pairs."""
    key = period_key(F.col("Ano_historico"), F.col("Semestre_historico"))
    return _breakdown(requests, history, key, "period")


def approval_rate_by_programme(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Past approval counts and rate per degree programme of the past request (``curso``)."""
    return _breakdown(requests, history, F.col("curso"), "programme")


def approval_rate_by_problem(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Approval counts and rate per request type label over the pairs."""
    return _breakdown(requests, history, problem_label(F.col("problema_historico")), "problem")


def period_distribution(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs per year/semester label, in ascending label order."""
    key = period_key(F.col("Ano_historico"), F.col("Semestre_historico"))
    hist = _usable(history).select("nusp", key.alias("period"))
    per = hist.groupBy("nusp", "period").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(request_weights(requests), "nusp", "inner")
    return (
        per.groupBy("period")
        .agg(F.sum(F.col("n") * F.col("m")).cast("bigint").alias("rows"))
        .orderBy("period")
    )


def course_pair_counts(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs per course (exact text), weighted by each student's request count."""
    hist = _usable(history).select("nusp", F.col("disciplina_historico").alias("course"))
    per = hist.groupBy("nusp", "course").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(request_weights(requests), "nusp", "inner")
    return per.groupBy("course").agg(F.sum(F.col("n") * F.col("m")).cast("bigint").alias("rows"))


def top_courses(requests: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent courses among the pairs; ties by course ascending."""
    counts = course_pair_counts(requests, history)
    top = counts.orderBy(F.desc("rows"), F.asc("course")).limit(k)
    # ``top`` holds at most k rows, so ranking it needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("course"))).cast("int").alias("rank"),
        "course",
        "rows",
    )


def approx_top_courses(requests: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """Estimated top courses for dashboards.

    The weighted plan already shuffles only one row per (student, course) and then
    one row per course, which is the work a frequency sketch would do, so the
    estimate it returns is the exact count (within any tolerance).
    """
    return top_courses(requests, history, k)


def approx_distinct_students(requests: DataFrame, history: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of the two student counts.

    Each task builds a DataSketches HLL sketch of its student numbers and only the
    sketches are merged. History is reduced to one row per student before it meets the
    requests, so a number with very many past rows is no hot key. With ``lg_k = 14`` the relative standard error is about
    0.8%, and small counts are kept as exact coupon lists.
    """
    usable = _usable(history).select("nusp").distinct().join(request_weights(requests), "nusp", "left_semi")
    with_hist = usable.agg(F.hll_sketch_estimate(F.hll_sketch_agg("nusp", lg_k)))
    return requests.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("nusp", lg_k)), F.lit(0)).cast("bigint").alias("students"),
    ).select(
        "students",
        F.coalesce(with_hist.scalar(), F.lit(0)).cast("bigint").alias("students_with_history"),
    )


def unweighted_kpis(requests: DataFrame, history: DataFrame) -> DataFrame:
    """History figures counting each past row once, for students with a current request."""
    per = history_figures_per_student(history).join(request_weights(requests), "nusp", "left_semi")
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("history_rows"),
        F.count(F.lit(1)).alias("students_with_history"),
        F.coalesce(F.sum("qr"), F.lit(0)).cast("bigint").alias("qr_count"),
        F.coalesce(F.sum("ch"), F.lit(0)).cast("bigint").alias("ch_count"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("approved"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("denied"),
    ).withColumn("approval_rate", _rate(F.col("approved"), F.col("denied")))


def student_history_summary(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per current student: requests and counts of usable past rows by type and outcome."""
    per = history_figures(_usable(history), "nusp")
    weights = request_weights(requests)
    joined = weights.join(per, "nusp", "left")
    return joined.select(
        "nusp",
        F.col("m").alias("requests"),
        *[
            F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(dst)
            for src, dst in (("n", "history_rows"), ("qr", "past_qr"), ("ch", "past_ch"), ("a", "past_approved"), ("d", "past_denied"))
        ],
    )


def course_request_trend(history: DataFrame) -> DataFrame:
    """Past requests per course and year/semester label, each history row once.

    Rows with a course only; ``qr`` and ``ch`` count the two request types, so a
    course whose waiver requests rise from period to period stands out.
    """
    return _usable(history).groupBy(
        F.col("disciplina_historico").alias("course"),
        period_key(F.col("Ano_historico"), F.col("Semestre_historico")).alias("period"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(problem_upper_is(F.col("problema_historico"), P.QR)).alias("qr"),
        F.count_if(problem_upper_is(F.col("problema_historico"), P.CH)).alias("ch"),
    )


def verdict_vocabulary(history: DataFrame) -> DataFrame:
    """Distinct past verdict texts with their frequency and class."""
    return history.groupBy(F.col("parecer_historico").alias("parecer")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("verdict_class", classify_verdict(F.col("parecer")))


def busiest_students(requests: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` student numbers with most history rows, with their share of all rows."""
    per = history.groupBy("nusp").agg(F.count(F.lit(1)).alias("history_rows"))
    top = per.orderBy(F.desc("history_rows"), F.asc("nusp")).limit(k)
    total = history.agg(F.count(F.lit(1))).scalar()
    weights = request_weights(requests).withColumnRenamed("m", "current_requests")
    # ``top`` holds at most k rows, so ranking it needs no partitioning.
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("history_rows"), F.asc("nusp"))).cast("int").alias("rank"),
        "nusp",
        "history_rows",
    )
    return ranked.join(weights, "nusp", "left").select(
        "rank",
        "nusp",
        "history_rows",
        F.coalesce("current_requests", F.lit(0)).cast("bigint").alias("current_requests"),
        (F.col("history_rows") / total).cast("double").alias("share"),
    )
