"""Streaming jobs equal their batch counterparts across batching, late rows and restarts.

Each test splits a stored table into several files, runs the job over the first
files, stops, adds the remaining files (plus redelivered copies and late rows where
the job must handle them) and restarts from the same checkpoint.
"""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tempfile

from compare import as_bag
from pyspark import cloudpickle
from pyspark.sql import functions as F

from revisa.operators import decisions, metrics, prepare
from revisa.sources.tables import read_table
from revisa.streaming import decisions as live_decisions
from revisa.streaming import ingest
from revisa.streaming.tables import StreamFolders


def _folders() -> StreamFolders:
    run = tempfile.mkdtemp(prefix="revisa-stream-test-")
    return StreamFolders(checkpoint=f"{run}/checkpoint", output=f"{run}/output")


def _write_chunks(df, folder: str, bucket_col, n: int, start: int = 0) -> None:
    """Write buckets ``start`` .. ``start + n - 1`` of ``df``, one file each."""
    for i in range(start, start + n):
        df.where(bucket_col == i).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/chunk_{i:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(
        folder
    )


def test_stream_decisions_restart_late_and_redelivered(spark, small_dir):
    events = read_table(spark, small_dir, "review_events")
    expected = decisions.fold_decisions(events).collect()
    src = tempfile.mkdtemp(prefix="revisa-events-")
    # Arrival order is scrambled across files: rows go to files by a hash of seq,
    # so later files carry rows older than ones already processed.
    bucket = F.pmod(F.xxhash64("seq"), F.lit(6))
    _write_chunks(events, src, bucket, 3)
    folders = _folders()
    q = live_decisions.run_decision_stream(_stream(spark, src, events.schema), folders)
    q.awaitTermination()
    _write_chunks(events, src, bucket, 3, start=3)
    # Redelivered copies of a slice of already processed rows.
    events.where(bucket == 0).limit(40).coalesce(1).write.parquet(f"{src}/chunk_900")
    q = live_decisions.run_decision_stream(_stream(spark, src, events.schema), folders)
    q.awaitTermination()
    got = live_decisions.current_decisions(spark, folders).collect()
    assert as_bag(got) == as_bag(expected)


def _live_events(spark, rows) -> str:
    """A folder with the action log ``rows``, made up for the test."""
    src = tempfile.mkdtemp(prefix="revisa-events-")
    log = spark.createDataFrame(rows, "request_id bigint, seq bigint, action string, value string")
    log.coalesce(1).write.parquet(f"{src}/log")
    return src


def test_stream_decisions_keeps_one_state_row_for_neighbouring_requests(spark):
    rows = [(request_id, request_id, "set_status", "Deferido SG") for request_id in range(640)]
    src = _live_events(spark, rows)
    q = live_decisions.run_decision_stream(_stream(spark, src, spark.read.parquet(f"{src}/log").schema), _folders())
    q.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in q.recentProgress if p.stateOperators) <= 640 / 32


def test_stream_decisions_with_odd_actions(spark):
    rows = [
        (None, 1, "set_status", "Deferido SG"),
        (1, 2, "reopen", None),
        (2, 3, "set_status", "Deferido SG"),
        (2, 4, "save_note", None),
        (3, 5, "save_note", "too early"),
        (3, 6, "set_status", "Deferido SG"),
        (4, 7, "set_status", "Deferido SG"),
        (4, 8, "save_note", "kept"),
        (4, 8, "save_note", "kept"),
        (5, 9, "set_status", "Deferido SG"),
        (5, 10, "save_note", "cleared"),
        (5, 11, "set_status", "no such status"),
        (-1, 12, "set_status", "Deferido SG"),
    ]
    src, folders = _live_events(spark, rows), _folders()
    live_decisions.run_decision_stream(
        _stream(spark, src, spark.read.parquet(f"{src}/log").schema), folders
    ).awaitTermination()
    got = {tuple(row) for row in live_decisions.current_decisions(spark, folders).collect()}
    assert got == {
        (None, "Deferido SG", ""),
        (1, "Pendente", ""),
        (2, "Deferido SG", ""),
        (3, "Deferido SG", ""),
        (4, "Deferido SG", "kept"),
        (5, "Pendente", ""),
        (-1, "Deferido SG", ""),
    }


class _List:
    """A list state held in memory."""

    def __init__(self):
        self.rows = []

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows


def test_live_fold_keeps_what_late_actions_need():
    statuses = ("Deferido SG", "Indeferido SG", "Pendente", "?")
    choices = [("set_status", status) for status in statuses] + [("save_note", "a"), ("save_note", "b")]
    for case in range(3000):
        rng = random.Random(case)
        log = [(seq, *rng.choice(choices)) for seq in range(rng.randint(1, 8))]
        status, note = "Pendente", ""
        for _seq, action, value in log:
            if action == "set_status":
                status = value if value.endswith("SG") else "Pendente"
                note = note if status != "Pendente" else ""
            elif status != "Pendente":
                note = value
        arrivals = rng.sample(log, len(log)) + rng.choices(log, k=2)
        processor, decision = live_decisions.RequestDecisions(), None
        processor.actions = _List()
        while arrivals:
            batch = [arrivals.pop(0) for _ in range(min(len(arrivals), rng.randint(1, 3)))]
            for row in processor.handleInputRows((0,), iter([(0, 7, *action) for action in batch]), None):
                decision = (row.status, row.justificativa)
        assert decision == (status, note), log


def test_processor_loads_where_the_package_is_missing(tmp_path):
    code = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'revisa' not in sys.modules"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    processor = cloudpickle.dumps(live_decisions.RequestDecisions())
    subprocess.run([sys.executable, "-c", code], input=processor, cwd=tmp_path, env=env, check=True)


def test_stream_decision_progress_matches_batch(spark, small_dir):
    events = read_table(spark, small_dir, "review_events")
    requests = prepare.prepare_requests(read_table(spark, small_dir, "term_requests"))
    expected = decisions.decision_progress(
        decisions.default_decisions(requests, decisions.fold_decisions(events))
    ).collect()
    src = tempfile.mkdtemp(prefix="revisa-events-")
    bucket = F.pmod(F.col("request_id"), F.lit(4))
    _write_chunks(events, src, bucket, 2)
    folders = _folders()
    q = live_decisions.run_decision_stream(_stream(spark, src, events.schema), folders)
    q.awaitTermination()
    _write_chunks(events, src, bucket, 2, start=2)
    q = live_decisions.run_decision_stream(_stream(spark, src, events.schema), folders)
    q.awaitTermination()
    current = live_decisions.current_decisions(spark, folders)
    got = decisions.decision_progress(decisions.default_decisions(requests, current)).collect()
    assert as_bag(got) == as_bag(expected)


def test_stream_request_ingest_exactly_once_across_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "term_requests")
    expected = prepare.prepare_requests(raw).collect()
    dropped = raw.count() - len(expected)
    src = tempfile.mkdtemp(prefix="revisa-requests-")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    for i, name in enumerate(files):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{src}/sheet_{i:03d}")
        if i == len(files) // 2:
            folders = _folders()
            q = ingest.run_request_ingest(_stream(spark, src, raw.schema), folders)
            q.awaitTermination()
            # The first sheet is uploaded again after the stop.
            raw.where(F.col("source_file") == files[0]).coalesce(1).write.parquet(f"{src}/sheet_again")
    q = ingest.run_request_ingest(_stream(spark, src, raw.schema), folders)
    q.awaitTermination()
    got = ingest.ingested_requests(spark, folders).collect()
    assert as_bag(got) == as_bag(expected)
    assert ingest.dropped_key_count(spark, folders).collect()[0].dropped == dropped


def test_stream_review_kpis_matches_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "term_requests")
    history = prepare.prepare_history(read_table(spark, small_dir, "request_history"))
    expected = metrics.review_kpis(prepare.prepare_requests(raw), history).collect()
    src = tempfile.mkdtemp(prefix="revisa-requests-")
    bucket = F.pmod(F.col("request_id"), F.lit(4))
    _write_chunks(raw, src, bucket, 2)
    folders = _folders()
    q = ingest.run_request_ingest(_stream(spark, src, raw.schema), folders)
    q.awaitTermination()
    _write_chunks(raw, src, bucket, 2, start=2)
    raw.where(bucket == 0).coalesce(1).write.parquet(f"{src}/chunk_again")
    q = ingest.run_request_ingest(_stream(spark, src, raw.schema), folders)
    q.awaitTermination()
    got = ingest.live_kpis(spark, folders, metrics.history_figures_per_student(history)).collect()
    assert as_bag(got) == as_bag(expected)
