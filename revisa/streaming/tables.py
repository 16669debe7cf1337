"""Tables that streaming jobs append to.

The jobs use Spark's own file sink. It records which files each batch committed, so a batch
that is run again after a stop adds nothing twice, and readers see whole batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamFolders:
    """Where a streaming job keeps its checkpoint and the table it appends to."""

    checkpoint: str
    output: str


def append_stream(rows: DataFrame, folders: StreamFolders, available_now: bool = True) -> StreamingQuery:
    """Start appending the streaming ``rows`` to the job's table.

    With ``available_now`` the query ends when all present input is processed.
    """
    # Readers find a table before the first batch is done.
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").parquet(folders.output)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(folders.output)


def appended_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every row that finished batches have appended."""
    return spark.read.parquet(folders.output)
