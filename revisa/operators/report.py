"""Validated preparation of a term, and the decision report built from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.operators import conform, decisions, prepare
from revisa.profile import DEFAULT_PROFILE, Profile

REPORT_COLUMNS = prepare.REQUEST_COLUMNS

# Report column -> header written in the exported sheet (request_id is not exported).
REPORT_HEADERS = {
    "nusp": "nusp",
    "nome_completo": P.HEADER_NOME,
    "problema_atual": "problema_atual",
    "link_requerimento": "link_requerimento",
    "plano_estudo": "plano_estudo",
    "plano_presenca": "plano_presenca",
    "parecer_servico_graduacao": P.HEADER_PARECER_SG,
    "observacao_sg": P.HEADER_OBSERVACAO_SG,
    "curso": "curso",
}


@dataclass
class PreparedInputs:
    """Both tables of a term after validation passed, before invalid keys are dropped.

    ``requests`` and ``history`` give the prepared tables; ``requests_with_source``
    also keeps the sheet name and line for joins to the upload log.
    """

    requests_keyed: DataFrame
    history_keyed: DataFrame

    @property
    def requests_with_source(self) -> DataFrame:
        valid = self.requests_keyed.where(F.col("nusp").isNotNull())
        return valid.select(*prepare.REQUEST_COLUMNS, "source_file", "line_no")

    @property
    def requests(self) -> DataFrame:
        return self.requests_with_source.select(*prepare.REQUEST_COLUMNS)

    @property
    def history(self) -> DataFrame:
        return self.history_keyed.where(F.col("nusp").isNotNull()).select(*prepare.HISTORY_COLUMNS)

    def write(self, out_dir: str) -> DataFrame:
        """Write both prepared tables under ``out_dir``; return the dropped-key counts.

        Rows in and rows dropped are observed while each table is written, so the
        input is scanned once. The counts table (``invalid_key_counts``) is written
        last and marks a finished run: readers take a run folder only once it exists.
        """
        spark = self.requests_keyed.sparkSession
        counts = []
        for name, keyed, columns in (
            ("requests", self.requests_keyed, [*prepare.REQUEST_COLUMNS, "source_file", "line_no"]),
            ("history", self.history_keyed, list(prepare.HISTORY_COLUMNS)),
        ):
            seen = Observation(name)
            observed = keyed.observe(
                seen,
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col("nusp").isNull()).alias("rows_dropped"),
            )
            observed.where(F.col("nusp").isNotNull()).select(*columns).write.mode("errorifexists").parquet(
                f"{out_dir}/{name}"
            )
            got = seen.get
            counts.append((name, got["rows_in"], got["rows_dropped"], got["rows_in"] - got["rows_dropped"]))
        table = spark.createDataFrame(
            counts, "source_table string, rows_in long, rows_dropped long, rows_kept long"
        )
        table.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/invalid_key_counts")
        return table


def prepare_inputs(
    requests_raw: DataFrame,
    history_raw: DataFrame,
    headers: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
) -> PreparedInputs:
    """Validate the sheets that hold rows, then prepare both tables.

    Raises :class:`revisa.operators.conform.MissingColumnsError` naming every gap when
    a loaded sheet lacks a required column; nothing is prepared or written then, for
    either table.
    """
    loaded = requests_raw.select("source_file", F.lit(P.KIND_REQUESTS).alias("kind")).unionByName(
        history_raw.select("source_file", F.lit(P.KIND_HISTORY).alias("kind"))
    )
    conform.validate_loaded_sheets(headers, loaded, profile)
    return PreparedInputs(
        requests_keyed=prepare.requests_with_keys(requests_raw),
        history_keyed=prepare.history_with_keys(history_raw),
    )


def full_report(
    requests_with_source: DataFrame,
    headers: DataFrame,
    decided: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    columns: tuple[str, ...] = REPORT_COLUMNS,
) -> DataFrame:
    """Prepared requests with both decision columns ensured and decisions applied."""
    flags = conform.decision_column_flags(headers, profile)
    ensured = decisions.ensure_decision_columns(requests_with_source, flags)
    return decisions.apply_decisions(ensured, decided).select(*columns)


def column_widths(report: DataFrame, headers: dict[str, str] = REPORT_HEADERS) -> DataFrame:
    """Sheet width per exported column: min(max(longest cell, header) + 2, 50).

    ``headers`` gives the columns and their headers in the sheet. Lengths count code points; a
    null cell measures 3, ``nusp`` is measured as decimal text. One aggregate pass over the report.
    """
    cols = list(headers)
    longest = report.agg(
        *[
            F.max(F.coalesce(F.length(F.col(c).cast("string")), F.lit(P.NULL_CELL_WIDTH))).alias(c)
            for c in cols
        ]
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(headers[c]).alias("column_name"),
            F.least(
                F.greatest(F.col(c), F.lit(len(headers[c]))) + 2, F.lit(P.MAX_COLUMN_WIDTH)
            ).cast("int").alias("width"),
        )
        for i, c in enumerate(cols)
    ]
    return longest.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
