"""Prepared requests and history laid out by student, for looking up single students.

A lookup in the stored tables parses every typed student number. These tables hold the parsed
numbers in order, so Parquet's ranges and Bloom filters tell which row groups can hold a student,
and a lookup reads only those. A student with very many rows spans several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.operators import history, prepare
from revisa.session import new_run_dir
from revisa.sources.tables import ReviewTables

REQUESTS, HISTORY = "requests", "history"


def write_student_tables(requests: DataFrame, past: DataFrame, folder: str) -> DataFrame:
    """Write prepared requests and history under ``folder``; list the files.

    One row for each file: ``source_table``, ``file``, its first and last student number and its rows.
    """
    spark = requests.sparkSession
    listed = []
    for name, table in ((REQUESTS, requests), (HISTORY, past)):
        # The hash deals out the rows of a student who has more than a partition holds.
        order = ["nusp", F.xxhash64(*table.columns)]
        laid_out = table.repartitionByRange(*order).sortWithinPartitions("nusp")
        laid_out.write.option("parquet.bloom.filter.enabled#nusp", "true").parquet(f"{folder}/{name}")
        files = spark.read.parquet(f"{folder}/{name}").groupBy(F.col("_metadata.file_name").alias("file"))
        ranges = [F.min("nusp").alias("first_nusp"), F.max("nusp").alias("last_nusp"), F.count(F.lit(1)).alias("rows")]
        listed.append(files.agg(*ranges).select(F.lit(name).alias("source_table"), "*"))
    return listed[0].unionByName(listed[1])


def requests_of(spark: SparkSession, folder: str, nusp: int) -> DataFrame:
    """The current requests of one student in file order."""
    return spark.read.parquet(f"{folder}/{REQUESTS}").where(F.col("nusp") == nusp).orderBy("request_id")


def history_of(spark: SparkSession, folder: str, nusp: int) -> DataFrame:
    """The past requests of one student, once for each current request, if any names a course."""
    requests, past = (spark.read.parquet(f"{folder}/{name}").where(F.col("nusp") == nusp) for name in (REQUESTS, HISTORY))
    return history.student_history(requests, past, F.lit(nusp))


def student_tables(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Lay out a term's requests and history by student in ``folder``, by default a new shared one."""
    tables = ReviewTables(spark, base_dir)
    folder = folder or new_run_dir(spark, "student_tables")
    return write_student_tables(prepare.prepare_requests(tables.requests), prepare.prepare_history(tables.history), folder)
