"""Writing the student dossiers as a Parquet table, however long one student's history is.

A dossier is one row, and Spark holds a row in one buffer, which doubles as it fills and ends
at 2 GB. A placeholder number can hold a tenth of all history, so its row alone could exhaust
an executor. Spark therefore writes the dossiers of ordinary length, and each longer one becomes
a file of its own in the same table: its distinct entries reach a task as plain sorted rows, and
are repeated there as numbers that point to the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa.operators.dossier import (
    HISTORY_FIELDS,
    HISTORY_ORDER,
    listed_history,
    student_dossiers,
    students_with_long_history,
)
from revisa.session import ship_package
from revisa.sources import files

#: Past entries that a dossier may list as a row of Spark, about 40 MB.
LONG_HISTORY = 200_000


def write_dossiers(requests: DataFrame, history: DataFrame, decisions: DataFrame, folder: str) -> None:
    """Write the rows of :func:`revisa.operators.dossier.student_dossiers` as the new table ``folder``."""
    # Few students are that large: at most one for each LONG_HISTORY listed entries.
    large = [r.nusp for r in students_with_long_history(requests, history, LONG_HISTORY).collect()]
    is_large = F.col("nusp").isin(large)
    dossiers = student_dossiers(requests, history.where(~is_large), decisions)
    dossiers.where(~is_large).write.parquet(folder)
    if large:
        heads = dossiers.where(is_large).drop("history")
        entries = listed_history(requests.where(is_large), history.where(is_large))
        _write_long(heads, entries, len(large), folder)


def _write_long(heads: DataFrame, entries: DataFrame, students: int, folder: str) -> None:
    """Write one file for each student of ``heads`` (dossiers without history) with their ``entries``."""
    ship_package(heads.sparkSession)
    rows = heads.unionByName(entries, allowMissingColumns=True).repartition(students, "nusp")
    in_order = [F.col(name).asc_nulls_last() for name in HISTORY_ORDER]
    ordered = rows.sortWithinPartitions("nusp", F.col("times").isNotNull(), *in_order)
    ordered.mapInArrow(_writer(folder, heads.columns), "nusp long").collect()


def _writer(folder: str, head_columns: list[str]):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nusp, pieces in itertools.groupby(_pieces(batches), key=lambda piece: piece["nusp"][0].as_py()):
            dossier = _dossier(pa.Table.from_batches(pieces), head_columns)
            with files.atomic_output(f"{folder}/student-{nusp}.parquet") as out:
                pq.write_table(dossier, out, store_schema=False)
            yield pa.RecordBatch.from_pydict({"nusp": [nusp]})

    return write


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the student changes."""
    for batch in batches:
        changes = np.flatnonzero(np.diff(batch["nusp"].to_numpy())) + 1
        for start, end in itertools.pairwise([0, *changes.tolist(), batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start)


def _dossier(rows: pa.Table, head_columns: list[str]) -> pa.Table:
    """One student's dossier from its head, the first row, and the sorted entries after it."""
    entries = rows.slice(1)
    times = entries["times"].to_numpy()
    listed = pa.array(np.repeat(np.arange(len(times), dtype=np.int32), times))
    fields = [entries[name].dictionary_encode().combine_chunks().take(listed) for name in HISTORY_FIELDS]
    items = pa.StructArray.from_arrays(fields, names=list(HISTORY_FIELDS))
    history = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), items)
    return rows.slice(0, 1).select(head_columns).append_column("history", history)
