"""Session defaults and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tractflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    On a cluster, leave ``master`` as None so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and written intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint directory). Only when none is set and the
    session runs in local mode, as in tests, a fresh temporary folder is
    created and registered; on a cluster a machine-local folder would not be
    visible to the executors, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tractflow-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def source_id(root: str) -> str:
    """Short name of a source folder, for what is kept separately for each."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, name: str, root: str) -> str:
    """Location of an output made from the sources in ``root``.

    It lies in the configured checkpoint folder itself, not in the session's own part of
    it, so that a later session finds saved models and stream state again.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or work_dir(spark)).rstrip('/')}/tables/{source_id(root)}/{name}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    The frame is persisted first so that the checkpoint write does not
    recompute it; the in-memory copy is released once the stored one exists.
    A lost executor then recomputes nothing upstream of this point.
    """
    work_dir(df.sparkSession)
    df = df.persist()
    stored = df.checkpoint(eager=True)
    df.unpersist()
    return stored
