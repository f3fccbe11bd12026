"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the library assumes: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Results of jobs that don't need each other, run at the same time so that small ones don't leave cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def own_session(spark: SparkSession) -> SparkSession:
    """A session with views of its own and the settings of the given one."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder set, a fresh one under the system
    temporary folder is made and registered; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def table_state(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a table file in ``data_dir`` is added, removed or rewritten; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(data_dir))
    state = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return str(files.agg(F.count("path"), state).first())


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for the outputs of ``job`` over the tables in ``data_dir``.

    It lies under the checkpoint folder and is keyed by the data folder and the
    state of its tables, so a rerun over the same tables finds its earlier
    outputs and can resume, while changed tables begin anew.
    """
    tag = hashlib.sha1(f"{os.path.abspath(data_dir)} {table_state(spark, data_dir)}".encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/tessera/{tag}/{job}"
