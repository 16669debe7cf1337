"""Incremental ingest of request sheets, and headline figures kept current while they arrive.

Request rows arrive as new files in a folder. Each batch is prepared with the rules of the
batch preparation (null tokens, key parsing, prepared names) and appended to one table. A
request that arrives again, for example in a sheet uploaded twice, is dropped by Spark's
checkpointed de-duplication. Rows whose student number cannot be read are kept in the table
without a number, which makes them easy to count, and are left out of the prepared requests.

The figures come from the appended requests and the figures of each student's history, which
is fixed and computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisa.operators import metrics, prepare
from revisa.streaming.tables import StreamFolders, append_stream, appended_rows


def run_request_ingest(requests_raw: DataFrame, folders: StreamFolders, available_now: bool = True) -> StreamingQuery:
    """Start the ingest job over a streaming DataFrame of raw request rows."""
    keyed = prepare.requests_with_keys(requests_raw.dropDuplicates(["request_id"]))
    return append_stream(keyed.select(*prepare.REQUEST_COLUMNS), folders, available_now)


def ingested_requests(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every prepared request appended so far, each once."""
    return appended_rows(spark, folders).where(F.col("nusp").isNotNull())


def dropped_key_count(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """How many requests were left out so far because their student number cannot be read."""
    return appended_rows(spark, folders).agg(F.count_if(F.col("nusp").isNull()).alias("dropped"))


def live_kpis(spark: SparkSession, folders: StreamFolders, history_figures: DataFrame) -> DataFrame:
    """The headline figures of the requests appended so far.

    ``history_figures`` is :func:`revisa.operators.metrics.history_figures_per_student` of the fixed
    history, best read from a stored table.
    """
    weights = ingested_requests(spark, folders).groupBy("nusp").agg(F.count(F.lit(1)).alias("m"))
    return metrics.kpis_from_weights(weights, history_figures)
