"""Session settings and the shared work folder.

Jobs that cut lineage or persist intermediate tables write under the folder
that the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent (a local run or a test) is a private folder created for the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages can be several hundred KB; keep Arrow batches to the Python
    # workers small so one batch never holds gigabytes of HTML.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "motocat",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for persisted tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``, used as
    written so that a restarted driver finds the same job folders and stream
    checkpoints.  When it is unset, the session's own checkpoint folder is
    used, or, in local mode only, a new local folder is made for this
    application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext
        sc = None
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # Executors on other machines cannot see a local folder.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="motocat-")
        sc.setCheckpointDir(_LOCAL_WORK[app])
    return _LOCAL_WORK[app]


def job_dir(spark: SparkSession, job: str, fresh: bool = False, scope: str | None = None) -> str:
    """A folder for one job's outputs inside the shared work folder.

    The same job name (and ``scope``, usually the input folder) always maps
    to the same folder, so a rerun overwrites or resumes its own outputs and
    jobs over different inputs never share checkpoints or ledgers.  ``fresh``
    adds a unique suffix for runs that must not share anything.
    """
    name = job
    if scope is not None:
        name = f"{name}-{hashlib.sha1(scope.encode('utf-8')).hexdigest()[:12]}"
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{work_dir(spark)}/motocat/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
