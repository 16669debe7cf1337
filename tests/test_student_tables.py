"""Lookups in tables laid out by student give the rows of the full scan and read few of them."""

from __future__ import annotations

import tempfile

import pytest
from compare import as_bag
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa.operators import prepare
from revisa.plans import jobs
from revisa.plans.student_tables import HISTORY, history_of, requests_of, student_tables, write_student_tables
from revisa.sources.tables import read_table


def rows_scanned(df: DataFrame) -> int:
    """Rows that the file scans of a query produced, before any filter."""
    df.collect()
    waiting, rows = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        plan = waiting.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            waiting.append(plan.executedPlan())
            continue
        if plan.nodeName().startswith("Scan parquet"):
            rows += plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        waiting += [children.apply(i) for i in range(children.size())]
        if hasattr(plan, "plan") and "QueryStage" in plan.getClass().getSimpleName():
            waiting.append(plan.plan())
    return rows


@pytest.fixture
def small_files(spark):
    """Keeps the small partitions of test tables apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_lookups_equal_full_scans_and_skip_other_students(spark, small_dir, small_files):
    folder = f"{tempfile.mkdtemp(prefix='revisa-students-')}/tables"
    files = student_tables(spark, small_dir, folder).collect()
    past = prepare.prepare_history(read_table(spark, small_dir, "request_history"))
    assert sum(f.rows for f in files if f.source_table == HISTORY) == past.count()
    busiest = jobs.student_requests(spark, small_dir).first().nusp
    for nusp in (busiest, 9_000_000, -5):
        assert requests_of(spark, folder, nusp).collect() == jobs.student_requests(spark, small_dir, nusp).collect()
        assert as_bag(history_of(spark, folder, nusp).collect()) == as_bag(jobs.student_history(spark, small_dir, nusp).collect())
    one = spark.read.parquet(f"{folder}/{HISTORY}").where("nusp != 9000000").groupBy("nusp").count().orderBy(F.desc("count")).first()
    lookup = spark.read.parquet(f"{folder}/{HISTORY}").where(F.col("nusp") == one.nusp)
    files_with_student = [f.rows for f in files if f.source_table == HISTORY and f.first_nusp <= one.nusp <= f.last_nusp]
    assert one["count"] <= rows_scanned(lookup) <= sum(files_with_student) < past.count() / 2


def test_a_student_with_very_many_rows_spans_files(spark, small_files):
    past = spark.range(40_000).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(9_000_000).alias("nusp"),
        *[F.col("id").cast("string").alias(c) for c in prepare.HISTORY_COLUMNS[1:]],
    )
    requests = spark.range(0).select(*[F.col("id").alias(c) for c in prepare.REQUEST_COLUMNS])
    files = write_student_tables(requests, past, f"{tempfile.mkdtemp(prefix='revisa-students-')}/t").collect()
    assert sum(f.last_nusp == 9_000_000 for f in files) >= 4 and max(f.rows for f in files) < 15_000
