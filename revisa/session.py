"""Session settings and shared folders.

Jobs that write (prepared tables, reports, streaming checkpoints) put their files
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. When a
session has none (a laptop, a test), a fresh local folder is made and registered
as the session's checkpoint folder, so later jobs of the session find it too.
Every run writes into its own new sub-folder and never deletes anything.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are designed for; see README for why each matters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets adaptive execution split a skewed join even when the aggregate after it
    # then needs its own (partially aggregated) shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-request decisions, per-student counts) grows with a term;
    # RocksDB keeps it off the JVM heap and checkpoints only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "revisa", extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (and ``extra``) applied; UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Where none is set, a local session gets a new temporary one; on a cluster that is an
    error, because executors could not share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="revisa-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run's outputs under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Jobs that run Python on executors (grouped state, workbook codecs) call this; it
    zips the installed package and registers the archive with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="revisa-code-")) / "revisa.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = Path(root) / name
                    zf.write(path, path.relative_to(package_dir.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
