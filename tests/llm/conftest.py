from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from revisa.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revisa-llm-test-"))
    return session


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[[list], DataFrame]:
    """Makes documents from texts, or from pairs of an id and a text."""

    def make(texts: list) -> DataFrame:
        rows = [t if isinstance(t, tuple) else (n, t) for n, t in enumerate(texts)]
        # Extra columns whose names operators might use themselves.
        rows = [(i, t, "src1" if n % 3 else "src0", "x", 1, 7.0) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, ids string, copy int, score double")

    return make


@pytest.fixture(scope="session")
def stored_texts() -> list[tuple[int, str]]:
    """The documents of the smallest stored corpus."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
