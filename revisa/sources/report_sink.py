"""Writing a report as a folder of styled workbooks, and reading such a folder back.

The report is range-partitioned on its row identity and sorted within each
partition, so each task writes its rows in order and the files, named by
partition and part, list the rows in order across the folder. A task starts a new
workbook whenever a sheet is full (1,048,575 data rows under the header). Every
file is written under a temporary name and renamed when complete, so a retried
task never leaves a partial workbook. The job returns a manifest of
``(path, rows)``. An empty report still gets one header-only workbook.
"""

from __future__ import annotations

import itertools
import numbers
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.operators.ordering import number_rows
from revisa.session import ship_package
from revisa.sources import files
from revisa.sources.sheets import cells_to_table, workbook_cells
from revisa.sources.workbook import write_workbook

MANIFEST_SCHEMA = "path string, rows long"
DATA_ROWS_PER_SHEET = P.XLSX_MAX_ROWS - 1


def _python_value(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, numbers.Integral):
        return int(value)
    return value


def _writer(folder: str, columns: list[str], header: list[str], widths, sheet_name: str, rows_per_file: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition = TaskContext.get().partitionId()
        rows = (
            tuple(_python_value(v) for v in record)
            for batch in batches
            for record in batch[columns].astype(object).itertuples(index=False, name=None)
        )
        for part in itertools.count():
            first = next(rows, None)
            if first is None:
                break
            name = f"part-{partition:05d}-{part:04d}.xlsx"
            chunk = itertools.chain([first], itertools.islice(rows, rows_per_file - 1))
            with files.atomic_output(f"{folder}/{name}") as out:
                count = write_workbook(out, header, chunk, widths, sheet_name)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "rows": [count]})

    return write


def write_workbooks(
    report: DataFrame,
    folder: str,
    order_by: str,
    columns: list[str],
    header: list[str],
    widths: list[int] | None = None,
    sheet_name: str = "Relatorio",
    rows_per_file: int = DATA_ROWS_PER_SHEET,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Write ``columns`` of ``report`` (in ``order_by`` order) as workbooks; return the manifest.

    ``header`` gives the sheet header for each column. The number of writing tasks
    follows the row count (about ``rows_per_task`` rows each), so a small report is
    one workbook and a large one is written by many tasks at once. The manifest is
    returned as a small local DataFrame of (path, rows).
    """
    spark = report.sparkSession
    ship_package(spark)
    files.make_dirs(folder)
    parts = max(1, -(-report.count() // rows_per_task))
    ordered = report.select(order_by, *columns).repartitionByRange(parts, order_by).sortWithinPartitions(order_by)
    writer = _writer(folder, columns, header, widths, sheet_name, rows_per_file)
    manifest = ordered.mapInPandas(writer, MANIFEST_SCHEMA).collect()
    if not manifest:
        one_task = spark.range(1, numPartitions=1)
        manifest = one_task.mapInPandas(_header_only(folder, header, widths, sheet_name), MANIFEST_SCHEMA).collect()
    return spark.createDataFrame([(r.path, r.rows) for r in manifest], MANIFEST_SCHEMA)


def _header_only(folder, header, widths, sheet_name):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _batch in batches:
            pass
        name = "part-00000-0000.xlsx"
        with files.atomic_output(f"{folder}/{name}") as out:
            write_workbook(out, header, iter(()), widths, sheet_name)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "rows": [0]})

    return write


def read_workbooks(
    spark: SparkSession,
    folder: str,
    header: list[str],
    columns: list[str],
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of a folder written by :func:`write_workbooks`, with ``position`` in file order."""
    cells = workbook_cells(spark, folder)
    table = cells_to_table(cells, header, missing_tokens=False)
    renamed = table.select(
        "source_file", "line_no", *[F.col(f"`{h}`").alias(c) for h, c in zip(header, columns)]
    )
    if types:
        renamed = renamed.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
    return number_rows(renamed, [F.col("source_file"), F.col("line_no")], "position").drop("source_file", "line_no")
