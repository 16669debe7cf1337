"""The decision report straight from uploaded request sheets, with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revisa.operators import conform, decisions, prepare, report
from revisa.plans.review import export_reports
from revisa.plans.uploads import read_request_sheets
from revisa.profile import DEFAULT_PROFILE, Profile

#: The report's columns; the degree programme is one of the extra columns here.
COLUMNS = (*[c for c in report.REPORT_COLUMNS if c != "curso"], "extras")


def report_from_sheets(
    spark: SparkSession,
    sheets_folder: str,
    events: DataFrame,
    out_dir: str,
    ts: str,
    id_column: str | None = None,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Write both reports of the sheets in ``sheets_folder`` to ``out_dir``; return the full one.

    Each sheet is read by its own header. Columns that the report does not know follow the others
    in the workbooks, one column for each header, and come as ``extras`` in the returned table.
    Beside the reports, ``dropped_lines`` counts the lines without a readable student number
    and ``unreadable_files`` lists files that are no sheets.

    Raises :class:`revisa.operators.conform.MissingColumnsError` before anything is written if a
    sheet lacks required columns; the message names every gap of every sheet.
    """
    out = out_dir.rstrip("/")
    sheets = read_request_sheets(spark, sheets_folder, id_column, profile)
    conform.validate_loaded_sheets(sheets.headers, sheets.headers, profile)

    lines = Observation("lines")
    keyed = prepare.requests_with_keys(sheets.requests, "extras").observe(
        lines, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("nusp").isNull()).alias("dropped")
    )
    valid = keyed.where(F.col("nusp").isNotNull())
    full = report.full_report(valid, sheets.headers, decisions.fold_decisions(events), profile, COLUMNS)

    headers = {c: h for c, h in report.REPORT_HEADERS.items() if c in COLUMNS}
    extra = {f"extra_{i}": name for i, name in enumerate(sheets.extra_names)}
    values = F.map_from_entries("extras")
    wide = full.withColumns({column: F.try_element_at(values, F.lit(name)) for column, name in extra.items()})
    exported = export_reports(wide, out, ts, headers | extra)

    counts = lines.get
    spark.createDataFrame([(counts["lines"], counts["dropped"])], "lines bigint, dropped bigint").coalesce(1).write.parquet(f"{out}/dropped_lines")
    sheets.errors.write.parquet(f"{out}/unreadable_files")
    return exported.full_report.select(*COLUMNS)
