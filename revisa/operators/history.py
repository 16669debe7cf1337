"""Pairing current requests with each student's past requests.

The pairing is a many-to-many left join on the student number: a student with *m*
requests and *n* history rows gives *m* x max(*n*, 1) rows. The figures built on
it (see :mod:`revisa.operators.metrics`) never materialise that fan-out; the row
level jobs here do, because their output is the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa.functions import problem_label, verdict_label

JOINED_COLUMNS = (
    "request_id", "nusp", "nome_completo", "problema_atual", "link_requerimento", "plano_estudo",
    "plano_presenca", "parecer_servico_graduacao", "observacao_sg", "curso_x", "disciplina_historico",
    "Ano_historico", "Semestre_historico", "problema_historico", "parecer_historico", "curso_y",
    "observacoes", "source_file",
)


#: History rows of one student that are paired in one task, about.
SLICE_ROWS = 100_000


def _dealt(requests: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``_slice``, to be joined on it and ``nusp``.

    A student with very many history rows (a placeholder number may hold a tenth of all) has them
    dealt out over slices by content, and the student's requests are in each slice. Other students
    have one slice. Few students are that large, at most one for each :data:`SLICE_ROWS` rows.
    """
    rows = history.groupBy("nusp").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > SLICE_ROWS)
    large = F.broadcast(rows.select("nusp", F.ceil(F.col("_rows") / SLICE_ROWS).cast("int").alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = history.join(large, "nusp", "left").withColumn("_slice", F.pmod(F.xxhash64(*history.columns), slices).cast("int"))
    met = requests.join(large, "nusp", "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return met.drop("_slices"), dealt.drop("_slices")


def join_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each prepared request paired with every history row of the same student.

    Requests without history keep one row with null history columns. The two
    ``curso`` columns become ``curso_x`` (request) and ``curso_y`` (history).

    Written as the inner pairs plus the unmatched requests rather than as one left
    join, so that the history of one student can be dealt out over many tasks.
    """
    req = requests.withColumnRenamed("curso", "curso_x")
    met, dealt = _dealt(req, history.withColumnRenamed("curso", "curso_y"))
    pairs = met.join(dealt, ["nusp", "_slice"]).select(*JOINED_COLUMNS)
    unmatched = req.join(history.select("nusp").distinct(), "nusp", "left_anti")
    missing = {c: F.lit(None).cast("string") for c in JOINED_COLUMNS if c not in unmatched.columns}
    return pairs.unionByName(unmatched.withColumns(missing).select(*JOINED_COLUMNS))


def with_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The request/history pairs whose past row names a course.

    Written as an inner join on history rows with a course, which is what the left
    join followed by the course filter reduces to; the filter reaches the scan.
    """
    req = requests.withColumnRenamed("curso", "curso_x")
    hist = history.where(F.col("disciplina_historico").isNotNull()).withColumnRenamed("curso", "curso_y")
    met, dealt = _dealt(req, hist)
    return met.join(dealt, ["nusp", "_slice"]).select(*JOINED_COLUMNS)


def history_flag(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Every current student with ``has_history`` (a past row with a course exists)."""
    usable = (
        history.where(F.col("disciplina_historico").isNotNull())
        .select("nusp")
        .distinct()
        .withColumn("has_history", F.lit(True))
    )
    return (
        requests.select("nusp")
        .distinct()
        .join(usable, "nusp", "left")
        .select("nusp", F.coalesce("has_history", F.lit(False)).alias("has_history"))
    )


def student_requests(requests: DataFrame, nusp: int) -> DataFrame:
    """One student's prepared requests in file order."""
    return requests.where(F.col("nusp") == F.lit(nusp)).orderBy("request_id")


HISTORY_OUTPUT = (
    "request_id", "nusp", "disciplina_historico", "Ano_historico", "Semestre_historico",
    "problema_historico", "parecer_historico", "curso_y", "observacoes", "source_file",
)


def student_history(requests: DataFrame, history: DataFrame, nusp: int) -> DataFrame:
    """One student's pairs as seen through the join, or nothing if none names a course."""
    req = requests.where(F.col("nusp") == F.lit(nusp))
    hist = history.where(F.col("nusp") == F.lit(nusp))
    pairs = join_history(req, hist).select(*HISTORY_OUTPUT)
    usable = hist.where(F.col("disciplina_historico").isNotNull()).select("nusp").limit(1)
    return pairs.join(usable, "nusp", "left_semi").select(*HISTORY_OUTPUT)


def history_view(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Labelled five-column history of every current student with usable history.

    All of a student's pairs are listed (null-course rows too), once per request of
    the student, when at least one of them names a course.
    """
    usable_students = history.where(F.col("disciplina_historico").isNotNull()).select("nusp").distinct()
    listed = requests.select("nusp").join(usable_students, "nusp", "left_semi")
    columns = [c for c in history.columns if c.endswith("_historico")]
    met, dealt = _dealt(listed, history.select("nusp", *columns, "source_file"))
    return met.join(dealt, ["nusp", "_slice"]).select(
        "nusp",
        F.col("disciplina_historico").alias("Disciplina"),
        F.col("Ano_historico").alias("Ano"),
        F.col("Semestre_historico").alias("Semestre"),
        problem_label(F.col("problema_historico")).alias("Problema"),
        verdict_label(F.col("parecer_historico")).alias("Parecer"),
    )
