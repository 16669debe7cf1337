"""Loading uploaded sheet folders into the shape of the stored tables.

The office uploads history sheets and request sheets as workbooks or CSV files with
hand-typed headers. :func:`load_uploads` reads both folders by content, conforms
each sheet's header cells through the profile's aliases, names every cell by its
canonical column, numbers the request rows by their position in the uploads (sheet
name, then line) and returns tables with the columns of ``request_history``,
``term_requests`` and ``upload_headers``. Every job in :mod:`revisa.plans.jobs`
then runs on them unchanged, for example ``report.prepare_inputs`` validates the
sheets before anything is prepared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.operators.conform import conform_columns
from revisa.operators.ordering import number_rows
from revisa.profile import DEFAULT_PROFILE, Profile
from revisa.functions import null_tokens
from revisa.sources.sheets import cells_to_table, mixed_cells, named_cell, with_header

# Canonical column -> stored-table column, per kind of sheet.
HISTORY_COLUMNS = {
    "nusp": "numero_usp", "disciplina": "disciplina", "Ano": "ano", "Semestre": "semestre",
    "problema": "problema", "parecer": "parecer", "curso": "curso", "observacoes": "observacoes",
}
REQUEST_COLUMNS = {
    "nusp": "n_usp", P.HEADER_NOME: "nome", "problema": "problema", "link_requerimento": "link_requerimento",
    "plano_estudo": "plano_estudo", "plano_presenca": "plano_presenca", P.HEADER_PARECER_SG: "parecer_sg",
    P.HEADER_OBSERVACAO_SG: "observacao_sg", "curso": "curso",
}
# Optional columns matched by their normalised header when no alias took the cell.
_OPTIONAL = {"curso": "curso", "observações": "observacoes", "observacoes": "observacoes"}


@dataclass
class Uploads:
    """Stored-shape requests and history, the upload log and the unreadable files."""

    requests: DataFrame
    history: DataFrame
    headers: DataFrame
    errors: DataFrame


def _sheet_headers(cells: DataFrame, kind: str) -> DataFrame:
    """The header of every sheet, up to its last name; blank headers in between are ``""``."""
    last = F.array_max(F.transform("cells", lambda name, i: F.when(name.isNotNull(), i + 1).otherwise(0)))
    names = F.slice("cells", 1, F.coalesce(last, F.lit(0)))
    header = F.transform(names, lambda name: F.coalesce(name, F.lit("")))
    return cells.where(F.col("idx") == 0).select("source_file", F.lit(kind).alias("kind"), header.alias("header"))


def _named_cells(spark: SparkSession, folder: str, kind: str, profile: Profile):
    cells, errors = mixed_cells(spark, folder)
    headers = _sheet_headers(cells, kind)
    conformed = conform_columns(headers, profile)
    optional = F.element_at(
        F.create_map(*[F.lit(x) for pair in _OPTIONAL.items() for x in pair]), F.col("normalized")
    )
    first_optional = Window.partitionBy("source_file", optional).orderBy("position")
    renamed = conformed.withColumn(
        "output_name",
        F.when(
            (F.col("output_name") == F.col("header")) & optional.isNotNull()
            & (F.row_number().over(first_optional) == 1),
            optional,
        ).otherwise(F.col("output_name")),
    )
    names = renamed.groupBy("source_file").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "output_name"))), lambda x: x["output_name"])
        .alias("_names")
    )
    named = cells.join(names, "source_file", "left").select(
        "path", "source_file", "idx", F.when(F.col("idx") == 0, F.col("_names")).otherwise(F.col("cells")).alias("cells")
    )
    uploaded = headers.withColumn("uploaded_at", F.current_timestamp())
    return named, uploaded, errors


@dataclass
class RequestSheets:
    """Request sheets with all their columns, their headers and the unreadable files.

    ``requests`` has the columns of the stored requests and ``extras``: the cells of every other
    column of the row's sheet, in sheet order, as ``name`` and ``value``. ``extra_names`` lists the
    names of all such columns.
    """

    requests: DataFrame
    headers: DataFrame
    errors: DataFrame
    extra_names: list[str]


def read_request_sheets(
    spark: SparkSession, folder: str, id_column: str | None = None, profile: Profile = DEFAULT_PROFILE
) -> RequestSheets:
    """Every request sheet under ``folder``, each read by its own header.

    ``id_column`` names the column that identifies requests; without one they are numbered in
    the order of sheet name and line. A degree programme (``Curso``) counts as an extra column.
    """
    cells, errors = mixed_cells(spark, folder)
    headers = _sheet_headers(cells, P.KIND_REQUESTS)
    conformed = conform_columns(headers, profile)
    stored = {name: column for name, column in REQUEST_COLUMNS.items() if name != "curso"}
    is_extra = ~F.col("output_name").isin(*stored, *([id_column] if id_column else []))
    # One row for each different extra header.
    extras = conformed.where(is_extra).groupBy("output_name").agg(F.min("position").alias("place"))
    extra_names = [r.output_name for r in extras.orderBy("place", "output_name").collect()]

    names = conformed.groupBy("source_file").agg(F.sort_array(F.collect_list(F.struct("position", "output_name"))).alias("names"))
    names = names.select("source_file", F.transform("names", lambda n: n["output_name"]).alias("names"))
    named = cells.join(names, "source_file").withColumn("cells", F.when(F.col("idx") == 0, F.col("names")).otherwise(F.col("cells")))
    pairs = F.transform("_header", lambda name, i: F.struct(name.alias("name"), null_tokens(F.get("cells", i)).alias("value")))
    requests = with_header(named).select(
        *([named_cell(id_column).try_cast("bigint").alias("request_id")] if id_column else []),
        "source_file",
        F.col("idx").alias("line_no"),
        *[named_cell(name).alias(column) for name, column in stored.items()],
        F.lit(None).cast("string").alias("curso"),
        F.filter(pairs, lambda pair: pair["name"].isin(extra_names)).alias("extras"),
    )
    if not id_column:
        requests = number_rows(requests, [F.col("source_file"), F.col("line_no")], "request_id")
    return RequestSheets(requests, headers, errors, extra_names)


def load_uploads(
    spark: SparkSession, history_folder: str, requests_folder: str, profile: Profile = DEFAULT_PROFILE
) -> Uploads:
    """Both uploaded folders as stored-shape tables, the upload log and unreadable files."""
    hist_cells, hist_headers, hist_errors = _named_cells(spark, history_folder, P.KIND_HISTORY, profile)
    req_cells, req_headers, req_errors = _named_cells(spark, requests_folder, P.KIND_REQUESTS, profile)

    history = cells_to_table(hist_cells, list(HISTORY_COLUMNS), missing_tokens=False).select(
        *[F.col(f"`{src}`").alias(dst) for src, dst in HISTORY_COLUMNS.items()], "source_file"
    )
    requests = cells_to_table(req_cells, list(REQUEST_COLUMNS), missing_tokens=False)
    requests = number_rows(requests, [F.col("source_file"), F.col("line_no")], "request_id").select(
        "request_id", "source_file", "line_no", *[F.col(f"`{src}`").alias(dst) for src, dst in REQUEST_COLUMNS.items()]
    )
    return Uploads(
        requests=requests,
        history=history,
        headers=hist_headers.unionByName(req_headers),
        errors=hist_errors.unionByName(req_errors),
    )
