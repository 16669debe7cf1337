"""Reading the corpus tables and keeping intermediate tables.

Operators take DataFrames; only the query functions at the end of each module read
tables by folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.session import new_run_dir, ship_package

#: Rows in one Arrow batch sent to Python; texts can be long, so batches stay small.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def python_workers(spark: SparkSession) -> None:
    """Let Python workers import this package and receive texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read one copy that survives the loss of an executor, instead of
    computing ``df`` again for each use.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
