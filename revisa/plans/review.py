"""The review run end to end: validated preparation, figures, dossiers, decisions, reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.operators import decisions, metrics, report
from revisa.sources.dossier_sink import write_dossiers
from revisa.sources.report_sink import write_workbooks
from revisa.sources.tables import ReviewTables

FULL_REPORT_PREFIX = "relatorio_completo_pareceres_"
NOT_REJECTED_PREFIX = "relatorio_nao_indeferidos_"
MANIFEST_PREFIX = "manifesto_"
DATA_PREFIX = "dados_"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M"


def report_timestamp(when: datetime | None = None) -> str:
    """The shared report timestamp, formatted ``%Y%m%d_%H%M`` (now by default)."""
    return (when or datetime.now()).strftime(TIMESTAMP_FORMAT)


@dataclass
class ExportResult:
    """The full report, the manifest of written files and both folder paths."""

    full_report: DataFrame
    manifest: DataFrame
    full_folder: str
    not_rejected_folder: str


def export_reports(full: DataFrame, out_dir: str, ts: str, headers: dict[str, str] = report.REPORT_HEADERS) -> ExportResult:
    """Write the full report and its not-rejected rows as workbook folders sharing ``ts``.

    ``full`` is the decided report (see :func:`revisa.operators.report.full_report`);
    ``headers`` gives its exported columns and their headers. The report is computed once
    and kept as a table beside the folders, which both folders, their column widths and the
    returned report are read from. Another table lists every workbook with its rows (see
    :func:`manifest_table`).
    """
    out = out_dir.rstrip("/")
    stored = f"{out}/{DATA_PREFIX}{ts}"
    full.write.parquet(stored)
    full = full.sparkSession.read.schema(full.schema).parquet(stored)
    columns, header = list(headers), list(headers.values())
    widths = [r.width for r in report.column_widths(full, headers).orderBy("position").collect()]
    full_folder, kept_folder = f"{out}/{FULL_REPORT_PREFIX}{ts}", f"{out}/{NOT_REJECTED_PREFIX}{ts}"
    manifest = write_workbooks(full, full_folder, "request_id", columns, header, widths).unionByName(
        write_workbooks(decisions.not_rejected(full), kept_folder, "request_id", columns, header, widths)
    )
    result = ExportResult(full, manifest, full_folder, kept_folder)
    manifest_table(result, ts).coalesce(1).write.parquet(manifest_folder(out_dir, ts))
    return result


def manifest_folder(out_dir: str, ts: str) -> str:
    """Where an export with timestamp ``ts`` keeps the table of its workbooks."""
    return f"{out_dir.rstrip('/')}/{MANIFEST_PREFIX}{ts}"


def manifest_table(result: ExportResult, ts: str) -> DataFrame:
    """One row per written workbook: report name, file name, data rows and timestamp."""
    path = F.col("path")
    report_name = F.when(path.contains(f"/{FULL_REPORT_PREFIX}"), F.lit(FULL_REPORT_PREFIX.rstrip("_"))).otherwise(
        F.lit(NOT_REJECTED_PREFIX.rstrip("_"))
    )
    return result.manifest.select(
        report_name.alias("report"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file"),
        F.col("rows"),
        F.lit(ts).alias("ts"),
    )


def run_review_session(
    spark: SparkSession,
    tables: ReviewTables,
    out_dir: str,
    ts: str | None = None,
) -> DataFrame:
    """Run the whole review from the stored tables; return the headline figures.

    Validation runs first and raises before anything is written. The prepared
    tables are written once and every later step reads them, so preparation is
    not recomputed. Outputs (each a Parquet table or workbook folder under
    ``out_dir``): prepared requests and history, top courses, period counts,
    dossiers, current decisions and both report folders.
    """
    out = out_dir.rstrip("/")
    prepared = report.prepare_inputs(tables.requests, tables.history, tables.headers)
    prepared.write(f"{out}/prepared")
    requests_src = spark.read.parquet(f"{out}/prepared/requests")
    history = spark.read.parquet(f"{out}/prepared/history")
    requests = requests_src.select(*report.REPORT_COLUMNS)

    metrics.top_courses(requests, history).write.parquet(f"{out}/top_courses")
    metrics.period_distribution(requests, history).write.parquet(f"{out}/period_distribution")

    decisions.fold_decisions(tables.events).write.parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    defaults = decisions.default_decisions(requests, decided)
    write_dossiers(requests, history, defaults, f"{out}/dossiers")

    full = report.full_report(requests_src, tables.headers, decided)
    export_reports(full, f"{out}/reports", ts or report_timestamp())

    kpis = metrics.review_kpis(requests, history)
    kpis.write.parquet(f"{out}/review_kpis")
    return spark.read.parquet(f"{out}/review_kpis")


__all__ = ["ExportResult", "export_reports", "report_timestamp", "run_review_session"]
