"""Streaming jobs over one term's stored tables.

Each job reads a stored table as a file stream (new files of the table are new
input), runs until everything present has been processed (``availableNow``) and
returns the resulting table. Checkpoints and outputs go to a new folder under the
session's shared checkpoint folder, so a job can be restarted from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisa.operators import decisions, metrics, prepare
from revisa.session import new_run_dir
from revisa.sources.tables import REQUEST_HISTORY, REVIEW_EVENTS, TERM_REQUESTS, read_table
from revisa.streaming import decisions as live_decisions
from revisa.streaming import ingest
from revisa.streaming.tables import StreamFolders


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream with the table's own schema.

    The path is written as a glob that matches only the table's name, which lets
    the file source read a table stored as one file as well as a folder of files.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def new_folders(spark: SparkSession, purpose: str) -> StreamFolders:
    """Checkpoint and output folders of a new run under the shared checkpoint folder."""
    run = new_run_dir(spark, purpose)
    return StreamFolders(checkpoint=f"{run}/checkpoint", output=f"{run}/output")


def stream_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current decision of every request with actions, kept by the live fold."""
    folders = new_folders(spark, "stream_decisions")
    live_decisions.run_decision_stream(stream_table(spark, base_dir, REVIEW_EVENTS), folders).awaitTermination()
    return live_decisions.current_decisions(spark, folders)


def stream_decision_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per decision status after the live fold of the action log."""
    requests = prepare.prepare_requests(read_table(spark, base_dir, TERM_REQUESTS))
    return decisions.decision_progress(decisions.default_decisions(requests, stream_decisions(spark, base_dir)))


def stream_request_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared requests appended by the incremental ingest of request rows."""
    folders = new_folders(spark, "stream_request_ingest")
    ingest.run_request_ingest(stream_table(spark, base_dir, TERM_REQUESTS), folders).awaitTermination()
    return ingest.ingested_requests(spark, folders)


def stream_review_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures kept current while requests stream in against fixed history."""
    folders = new_folders(spark, "stream_review_kpis")
    ingest.run_request_ingest(stream_table(spark, base_dir, TERM_REQUESTS), folders).awaitTermination()
    figures = metrics.history_figures_per_student(prepare.prepare_history(read_table(spark, base_dir, REQUEST_HISTORY)))
    return ingest.live_kpis(spark, folders, figures)
