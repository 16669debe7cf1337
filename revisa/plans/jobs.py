"""Review jobs over one term's stored tables.

Every job takes a Spark session and the folder holding the term's tables
(``request_history``, ``term_requests``, ``review_events``, ``saved_decisions``
and ``upload_headers``, one Parquet dataset each) and returns a lazy DataFrame. The
jobs only compose the operators in :mod:`revisa.operators`; nothing is collected
except the gap list of the validation step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa import functions as fn
from revisa.operators import conform, decisions, dossier, history, metrics, prepare, quality, report
from revisa.operators.backlog import review_backlog_by_day as backlog_by_day
from revisa.operators import session_reports, terms
from revisa.operators.ordering import number_rows
from revisa.operators.suggestions import suggest_student_numbers as suggest_numbers
from revisa.plans.review import export_reports as write_reports
from revisa.plans.review import MANIFEST_PREFIX, report_timestamp, run_review_session
from revisa.session import new_run_dir
from revisa.sources.report_sink import read_workbooks, write_workbooks
from revisa.sources.tables import ReviewTables, read_table


def _prepared(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = ReviewTables(spark, base_dir)
    return prepare.prepare_requests(t.requests), prepare.prepare_history(t.history)


def _busiest_requester(requests: DataFrame):
    """The student with most current requests (ties: smallest number), as a scalar."""
    return (
        requests.groupBy("nusp")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("nusp"))
        .limit(1)
        .select("nusp")
        .scalar()
    )


def _folded(spark: SparkSession, base_dir: str) -> DataFrame:
    return decisions.fold_decisions(ReviewTables(spark, base_dir).events)


def _full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ReviewTables(spark, base_dir)
    return report.full_report(
        prepare.prepare_requests(t.requests, keep_source=True),
        t.headers,
        decisions.fold_decisions(t.events),
    )


# --- preparation ---------------------------------------------------------------------


def prepare_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the loaded sheets, write both prepared tables, return the prepared requests.

    The tables and their dropped-key counts go to a new folder under the session's
    checkpoint folder; the returned requests are read from the written table.
    """
    t = ReviewTables(spark, base_dir)
    prepared = report.prepare_inputs(t.requests, t.history, t.headers)
    out = new_run_dir(spark, "prepare_inputs")
    prepared.write(out)
    return spark.read.parquet(f"{out}/requests").select(*prepare.REQUEST_COLUMNS)


def clean_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's parsed student number; rows whose number cannot be read are left out."""
    return prepare.clean_request_keys(ReviewTables(spark, base_dir).requests)


def tag_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared history: valid keys only, repeats kept, columns named ``*_historico``."""
    return prepare.prepare_history(ReviewTables(spark, base_dir).history)


def invalid_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, dropped for an unreadable student number, and kept, per input table."""
    t = ReviewTables(spark, base_dir)
    return prepare.invalid_key_counts(t.history, t.requests)


def quarantine_invalid_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every history and request row whose student number cannot be read to its own table.

    The table is written to ``out_dir``, by default a new shared folder, and returned.
    """
    t = ReviewTables(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    rows = prepare.quarantine_invalid_keys(t.history, t.requests)
    rows.write.parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def assign_request_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-based position of every request row in (sheet name, line) order, before cleaning."""
    return prepare.assign_request_id(ReviewTables(spark, base_dir).requests)


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each uploaded header cell with its normalised form and conformed column name."""
    return conform.conform_columns(ReviewTables(spark, base_dir).headers).drop("kind")


def require_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The required columns each uploaded sheet lacks after header conformance."""
    return conform.require_columns(ReviewTables(spark, base_dir).headers)


def header_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct conformed header layouts per sheet kind, with counts and validity."""
    return conform.header_layouts(ReviewTables(spark, base_dir).headers)


def infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type each column of the two uploaded tables reads as once null tokens are removed."""
    t = ReviewTables(spark, base_dir)
    skip = ("request_id", "source_file", "line_no")
    hist_text = ("numero_usp", "disciplina", "ano", "semestre", "problema", "parecer")
    req_text = (
        "n_usp", "nome", "problema", "link_requerimento", "plano_estudo", "plano_presenca",
        "parecer_sg", "observacao_sg",
    )
    return quality.infer_types(t.history, "request_history", hist_text, skip).unionByName(
        quality.infer_types(t.requests, "term_requests", req_text, skip)
    )


# --- pairs and history ---------------------------------------------------------------


def join_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request paired with every history row of the same student; requests without history kept."""
    return history.join_history(*_prepared(spark, base_dir))


def with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request/history pairs whose past row names a course."""
    return history.with_history(*_prepared(spark, base_dir))


def history_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current student with whether a past row naming a course exists."""
    return history.history_flag(*_prepared(spark, base_dir))


def student_requests(spark: SparkSession, base_dir: str, nusp: int | None = None) -> DataFrame:
    """Requests of student ``nusp``, by default the one with most requests."""
    req, _ = _prepared(spark, base_dir)
    return req.where(F.col("nusp") == (_busiest_requester(req) if nusp is None else F.lit(nusp))).orderBy("request_id")


def student_history(spark: SparkSession, base_dir: str, nusp: int | None = None) -> DataFrame:
    """Pairs of student ``nusp`` (default: most requests), or nothing if none names a course."""
    req, hist = _prepared(spark, base_dir)
    k = _busiest_requester(req) if nusp is None else F.lit(nusp)
    return history.student_history(req, hist, k)


def history_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled history of every current student with usable history, once per request."""
    return history.history_view(*_prepared(spark, base_dir))


# --- figures -------------------------------------------------------------------------


def review_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row headline figures of the review."""
    return metrics.review_kpis(*_prepared(spark, base_dir))


def request_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of prepared requests, repeats included."""
    return metrics.request_count(_prepared(spark, base_dir)[0])


def distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct current students, and those among them with usable history."""
    return metrics.distinct_students(*_prepared(spark, base_dir))


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current students with usable history, with its text label."""
    return metrics.history_coverage(*_prepared(spark, base_dir))


def problem_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose past type is QR and CH."""
    return metrics.problem_counts(*_prepared(spark, base_dir))


def approval_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved and denied pairs and the approval rate, with its text label."""
    return metrics.approval_rate(*_prepared(spark, base_dir))


def percent_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two headline percentages as rows with their one-decimal labels."""
    return metrics.percent_labels(*_prepared(spark, base_dir))


def period_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per year/semester label, in label order."""
    return metrics.period_distribution(*_prepared(spark, base_dir))


def top_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five courses with most pairs."""
    return metrics.top_courses(*_prepared(spark, base_dir))


def approx_top_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated five courses with most pairs."""
    return metrics.approx_top_courses(*_prepared(spark, base_dir))


def approx_distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of the two student counts."""
    return metrics.approx_distinct_students(*_prepared(spark, base_dir))


def approval_rate_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval counts and rate per course over the pairs."""
    return metrics.approval_rate_by_course(*_prepared(spark, base_dir))


def approval_rate_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval counts and rate per year/semester label over the pairs."""
    return metrics.approval_rate_by_period(*_prepared(spark, base_dir))


def approval_rate_by_problem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval counts and rate per request type label over the pairs."""
    return metrics.approval_rate_by_problem(*_prepared(spark, base_dir))


def approval_rate_by_programme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval counts and rate per degree programme over the request-history pairs."""
    return metrics.approval_rate_by_programme(*_prepared(spark, base_dir))


def unweighted_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """History figures counting each past row once."""
    return metrics.unweighted_kpis(*_prepared(spark, base_dir))


def student_history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current student: requests and counts of usable past rows by type and outcome."""
    return metrics.student_history_summary(*_prepared(spark, base_dir))


def busiest_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten student numbers with most history rows and their share."""
    return metrics.busiest_students(*_prepared(spark, base_dir))


def course_request_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past requests per course and period (each history row once), with QR and CH counts."""
    return metrics.course_request_trend(_prepared(spark, base_dir)[1])


def kpis_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline figures of every past term against the history before it."""
    return terms.kpis_by_term(_prepared(spark, base_dir)[1])


def clashing_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of courses for which the same students reported timetable clashes in one term."""
    return terms.clashing_courses(_prepared(spark, base_dir)[1])


def consolidate_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one history from all sheets, and the rows that later sheets replaced; return the first.

    The tables ``history`` and ``replaced`` go to ``out_dir``, by default a new shared folder.
    """
    out_dir = out_dir or new_run_dir(spark, "consolidated_history")
    prepared = _prepared(spark, base_dir)[1]
    # Both tables are written from one comparison of the sheets.
    marked = terms.mark_replaced(prepared, ReviewTables(spark, base_dir).headers).persist(StorageLevel.DISK_ONLY)
    history, replaced = terms.consolidate_history(prepared, marked)
    history.write.parquet(f"{out_dir}/history")
    replaced.write.parquet(f"{out_dir}/replaced")
    marked.unpersist()
    return spark.read.schema(history.schema).parquet(f"{out_dir}/history")


def verdict_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct past verdict texts with frequency and class."""
    return metrics.verdict_vocabulary(_prepared(spark, base_dir)[1])


# --- labels --------------------------------------------------------------------------


def classify_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct past verdict with its class (approved, denied, undecided)."""
    hist = _prepared(spark, base_dir)[1]
    verdicts = hist.select(F.col("parecer_historico").alias("parecer")).distinct()
    return verdicts.withColumn("verdict_class", fn.classify_verdict(F.col("parecer")))


def problem_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct past request type with its display label."""
    hist = _prepared(spark, base_dir)[1]
    types = hist.select(F.col("problema_historico").alias("problema")).distinct()
    return types.withColumn("label", fn.problem_label(F.col("problema")))


def verdict_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct past verdict with its display label."""
    hist = _prepared(spark, base_dir)[1]
    verdicts = hist.select(F.col("parecer_historico").alias("parecer")).distinct()
    return verdicts.withColumn("label", fn.verdict_label(F.col("parecer")))


def period_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (year, semester) of the history with its period label."""
    hist = _prepared(spark, base_dir)[1]
    pairs = hist.select(F.col("Ano_historico").alias("ano"), F.col("Semestre_historico").alias("semestre")).distinct()
    return pairs.withColumn("period", fn.period_key(F.col("ano"), F.col("semestre")))


def attachment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each request's three links were supplied."""
    return dossier.attachment_status(_prepared(spark, base_dir)[0])


# --- students ------------------------------------------------------------------------


def first_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current student's name from their first request."""
    return dossier.first_per_student(_prepared(spark, base_dir)[0])


def student_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current students in name order with their roster position."""
    return dossier.student_roster(_prepared(spark, base_dir)[0])


def student_dossiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested dossier per current student: requests with decisions, labelled history."""
    req, hist = _prepared(spark, base_dir)
    defaults = decisions.default_decisions(req, _folded(spark, base_dir))
    return dossier.student_dossiers(req, hist, defaults)


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whose requests carry differing names."""
    return quality.name_variants(_prepared(spark, base_dir)[0])


def repeated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of requests with identical content."""
    return quality.repeated_requests(_prepared(spark, base_dir)[0])


# --- decisions and reports -----------------------------------------------------------


def fold_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's current status and note folded from the action log."""
    return _folded(spark, base_dir)


def default_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A decision for every prepared request, pending where reviewers made none."""
    return decisions.default_decisions(_prepared(spark, base_dir)[0], _folded(spark, base_dir))


def decision_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per decision status and how many carry a note."""
    return decisions.decision_progress(default_decisions(spark, base_dir))


def upsert_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored decisions merged with the action log.

    The whole log is folded onto the stored decisions, so running the merge again, also with a
    longer log or with actions that arrived late, gives the decisions that the log implies.
    """
    t = ReviewTables(spark, base_dir)
    return decisions.upsert_decisions(t.saved, t.events)


def stale_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose stored decision differs from the fold of the action log."""
    t = ReviewTables(spark, base_dir)
    return decisions.stale_decisions(t.saved, t.events)


def ensure_decision_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both report decision columns, empty where the request's sheet lacked them."""
    t = ReviewTables(spark, base_dir)
    req = prepare.prepare_requests(t.requests, keep_source=True)
    flags = conform.decision_column_flags(t.headers)
    return decisions.ensure_decision_columns(req, flags).select(
        "request_id", "parecer_servico_graduacao", "observacao_sg"
    )


def apply_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report: requests with current decisions overlaid on verdict and note."""
    return _full_report(spark, base_dir)


def merge_session_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full report merged from each reviewer's own decisions.

    Requests on which reviewers disagree are written to ``out_dir`` with each one's verdict and
    note, by default to a new shared folder.
    """
    t = ReviewTables(spark, base_dir)
    requests = prepare.prepare_requests(t.requests, keep_source=True)
    base = decisions.ensure_decision_columns(requests, conform.decision_column_flags(t.headers)).select(*report.REPORT_COLUMNS)
    decided = session_reports.reviewer_decisions(t.events, read_table(spark, base_dir, "action_reviewers"))
    merged, disputed = session_reports.merge_session_reports(base, decided)
    disputed.write.parquet(out_dir or new_run_dir(spark, "disputed_requests"))
    return merged


def not_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows whose verdict is not exactly the office's rejection."""
    return decisions.not_rejected(_full_report(spark, base_dir))


def report_from_saved_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report with decisions taken from the stored decisions table."""
    t = ReviewTables(spark, base_dir)
    return report.full_report(
        prepare.prepare_requests(t.requests, keep_source=True),
        t.headers,
        decisions.saved_decisions_state(t.saved),
    )


def column_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet column widths of the full report."""
    return report.column_widths(_full_report(spark, base_dir))


# --- quality -------------------------------------------------------------------------


def duplicate_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History lines stored more than once, with their number of copies."""
    return quality.duplicate_history_rows(ReviewTables(spark, base_dir).history)


def file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded sheet: rows, unreadable student numbers and missing columns."""
    t = ReviewTables(spark, base_dir)
    return quality.file_quality_report(t.headers, t.history, t.requests)


def decision_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures of the action log."""
    t = ReviewTables(spark, base_dir)
    return quality.decision_event_audit(t.events, t.requests)


def decision_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: first reviewer action, latest status change and the hours between."""
    return quality.decision_turnaround(ReviewTables(spark, base_dir).events)


def daily_review_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per UTC day and action type."""
    return quality.daily_review_activity(ReviewTables(spark, base_dir).events)


def review_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """This term's requests in each decision status at the end of every review day."""
    return backlog_by_day(_prepared(spark, base_dir)[0], ReviewTables(spark, base_dir).events)


def suggest_student_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with an unreadable student number and the number of their only namesake."""
    return suggest_numbers(ReviewTables(spark, base_dir).requests)


def decision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status that each request passed through, in order."""
    return quality.decision_history(ReviewTables(spark, base_dir).events)


def reviewer_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions, requests, decisions and mean hours to a decision of each reviewer."""
    reviewers = read_table(spark, base_dir, "action_reviewers")
    return quality.reviewer_workload(ReviewTables(spark, base_dir).events, reviewers)


def requests_by_programme(spark: SparkSession, base_dir: str) -> DataFrame:
    """This term's prepared requests by degree programme and request type."""
    requests, _ = _prepared(spark, base_dir)
    problem = fn.problem_label(F.col("problema_atual"))
    groups = requests.groupBy(F.col("curso").alias("programme"), problem.alias("problem"))
    return groups.agg(F.count(F.lit(1)).alias("requests"))


# --- files and whole runs ------------------------------------------------------------


def sink_xlsx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the prepared requests as sharded workbooks and return the rows read back.

    The workbooks hold no ``request_id``; it is restored from row order, which the
    writer keeps equal to ``request_id`` order. A manifest of their paths and rows is
    written beside them.
    """
    prepared = _prepared(spark, base_dir)[0].persist()
    columns = list(report.REPORT_HEADERS)
    header = [report.REPORT_HEADERS[c] for c in columns]
    widths = [r.width for r in report.column_widths(prepared).orderBy("position").collect()]
    folder = f"{new_run_dir(spark, 'sink_xlsx')}/workbooks"
    manifest = write_workbooks(prepared, folder, "request_id", columns, header, widths)
    manifest.coalesce(1).write.parquet(f"{folder.removesuffix('/workbooks')}/manifest")
    back = read_workbooks(spark, folder, header, columns, {"nusp": "bigint"})
    ids = number_rows(prepared.select("request_id"), [F.col("request_id")], "position")
    prepared.unpersist()
    return back.join(ids, "position").select(*report.REPORT_COLUMNS)


def export_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both report folders (one shared timestamp) and their manifest; return the full report.

    They go to ``out_dir``, by default a new shared folder.
    """
    out = out_dir or new_run_dir(spark, "export_reports")
    return write_reports(_full_report(spark, base_dir), out, report_timestamp()).full_report


def report_manifest(spark: SparkSession, base_dir: str, export_dir: str | None = None) -> DataFrame:
    """Each exported workbook with its report, rows and timestamp.

    Lists the exports that :func:`export_reports` left in ``export_dir``; without one, a
    new export is made first.
    """
    if export_dir is None:
        export_dir = new_run_dir(spark, "report_manifest")
        export_reports(spark, base_dir, export_dir)
    return spark.read.parquet(f"{export_dir.rstrip('/')}/{MANIFEST_PREFIX}*")


def review_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole review from the stored tables; return the headline figures."""
    return run_review_session(spark, ReviewTables(spark, base_dir), new_run_dir(spark, "review_session"))
