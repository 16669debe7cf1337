"""Loading the office's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder. The
loaders only build lazy scans, so Spark prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REQUEST_HISTORY = "request_history"
TERM_REQUESTS = "term_requests"
REVIEW_EVENTS = "review_events"
SAVED_DECISIONS = "saved_decisions"
UPLOAD_HEADERS = "upload_headers"

# Raw column names of the stored tables.
HISTORY_RAW_COLUMNS = (
    "numero_usp", "disciplina", "ano", "semestre", "problema", "parecer", "curso", "observacoes", "source_file",
)
REQUEST_RAW_COLUMNS = (
    "request_id", "source_file", "line_no", "n_usp", "nome", "problema", "link_requerimento",
    "plano_estudo", "plano_presenca", "parecer_sg", "observacao_sg", "curso",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of the stored table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A lazy scan of the stored table ``name``."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class ReviewTables:
    """Lazy handles on the five tables of one review term."""

    spark: SparkSession
    base_dir: str

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, REQUEST_HISTORY)

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, TERM_REQUESTS)

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, REVIEW_EVENTS)

    @property
    def saved(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, SAVED_DECISIONS)

    @property
    def headers(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, UPLOAD_HEADERS)
