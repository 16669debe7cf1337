"""Cleaning and tagging the two uploaded tables.

Requests and history arrive with every cell as typed. Preparation nulls the
missing-value tokens, parses the student number (dropping rows where it cannot be
read) and gives the columns their prepared names. History columns get a
``_historico`` suffix so they never clash with request columns after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa.functions import null_tokens, with_clean_key
from revisa.operators.ordering import number_rows

# Prepared request columns, in report order after request_id.
REQUEST_COLUMNS = (
    "request_id", "nusp", "nome_completo", "problema_atual", "link_requerimento", "plano_estudo",
    "plano_presenca", "parecer_servico_graduacao", "observacao_sg", "curso",
)
# Prepared history columns.
HISTORY_COLUMNS = (
    "nusp", "disciplina_historico", "Ano_historico", "Semestre_historico", "problema_historico",
    "parecer_historico", "curso", "observacoes", "source_file",
)

# Raw request cell -> prepared name.
_REQUEST_RENAMES = {
    "nome": "nome_completo",
    "problema": "problema_atual",
    "link_requerimento": "link_requerimento",
    "plano_estudo": "plano_estudo",
    "plano_presenca": "plano_presenca",
    "parecer_sg": "parecer_servico_graduacao",
    "observacao_sg": "observacao_sg",
    "curso": "curso",
}
# Raw history cell -> prepared name.
_HISTORY_RENAMES = {
    "disciplina": "disciplina_historico",
    "ano": "Ano_historico",
    "semestre": "Semestre_historico",
    "problema": "problema_historico",
    "parecer": "parecer_historico",
    "curso": "curso",
    "observacoes": "observacoes",
}


def requests_with_keys(raw: DataFrame, *kept: str) -> DataFrame:
    """Every raw request row with its cells token-nulled and its parsed key (null if invalid).

    Keeps ``source_file``, ``line_no`` and the raw key so quality reports can reuse it, and the
    columns ``kept`` as they are.
    """
    keyed = with_clean_key(raw, "n_usp", "nusp")
    return keyed.select(
        F.col("request_id"),
        F.col("source_file"),
        F.col("line_no"),
        F.col("n_usp").alias("raw_key"),
        F.col("nusp"),
        *[null_tokens(F.col(src)).alias(dst) for src, dst in _REQUEST_RENAMES.items()],
        *kept,
    )


def history_with_keys(raw: DataFrame) -> DataFrame:
    """Every raw history row, token-nulled, with its parsed key (null if invalid)."""
    keyed = with_clean_key(raw, "numero_usp", "nusp")
    return keyed.select(
        F.col("numero_usp").alias("raw_key"),
        F.col("nusp"),
        *[null_tokens(F.col(src)).alias(dst) for src, dst in _HISTORY_RENAMES.items()],
        F.col("source_file"),
    )


def prepare_requests(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Prepared requests: valid keys only, repeats kept, prepared column names.

    With ``keep_source`` the sheet name and line are kept for joins to the upload log.
    """
    extra = ["source_file", "line_no"] if keep_source else []
    return requests_with_keys(raw).where(F.col("nusp").isNotNull()).select(*REQUEST_COLUMNS, *extra)


def prepare_history(raw: DataFrame) -> DataFrame:
    """Prepared (tagged) history: valid keys only, repeats kept, ``_historico`` names."""
    return history_with_keys(raw).where(F.col("nusp").isNotNull()).select(*HISTORY_COLUMNS)


def clean_request_keys(raw: DataFrame) -> DataFrame:
    """``(request_id, nusp)`` for each request whose typed number is valid."""
    return with_clean_key(raw.select("request_id", "n_usp"), "n_usp", "nusp").where(
        F.col("nusp").isNotNull()
    ).select("request_id", "nusp")


def invalid_key_counts(history_raw: DataFrame, requests_raw: DataFrame) -> DataFrame:
    """Rows in, dropped for an unreadable student number, and kept, per input table."""

    def counts(df: DataFrame, key: str, name: str) -> DataFrame:
        return with_clean_key(df.select(key), key, "_key").agg(
            F.lit(name).alias("source_table"),
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("_key").isNull()).alias("rows_dropped"),
        )

    both = counts(history_raw, "numero_usp", "history").unionByName(counts(requests_raw, "n_usp", "requests"))
    return both.withColumn("rows_kept", F.col("rows_in") - F.col("rows_dropped"))


def quarantine_invalid_keys(history_raw: DataFrame, requests_raw: DataFrame) -> DataFrame:
    """Every row set aside because its student number cannot be read, from both tables."""
    hist = with_clean_key(history_raw.select("source_file", "numero_usp"), "numero_usp", "_key")
    hist = hist.where(F.col("_key").isNull()).select(
        F.lit("history").alias("source_table"),
        "source_file",
        F.lit(None).cast("bigint").alias("request_id"),
        F.col("numero_usp").alias("raw_key"),
    )
    req = with_clean_key(requests_raw.select("source_file", "request_id", "n_usp"), "n_usp", "_key")
    req = req.where(F.col("_key").isNull()).select(
        F.lit("requests").alias("source_table"),
        "source_file",
        F.col("request_id"),
        F.col("n_usp").alias("raw_key"),
    )
    return hist.unionByName(req)


def assign_request_id(raw: DataFrame, id_column: str = "position") -> DataFrame:
    """Zero-based position of every row in (sheet name, line) order, before any row is dropped.

    The numbering is distributed (see :func:`revisa.operators.ordering.number_rows`),
    so a sheet holding a third of all rows is spread over many tasks.
    """
    keys = raw.select("source_file", "line_no")
    return number_rows(keys, [F.col("source_file"), F.col("line_no")], id_column, start=0)
