"""Spark session helpers.

The library never owns a cluster's configuration: jobs run on whatever
session they are given.  :func:`local_session` is for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Settings the jobs are designed for; on a cluster they belong in the
# submission, here they are applied to local sessions only.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches that carry zip archives to Python stay bounded in bytes,
    # not only in rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stratus") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("STRATUS_DRIVER_MEMORY", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always respected.  Only a local session without one gets a fresh folder;
    on a cluster a missing setting is an error, since a folder on one machine
    is not visible to the executors.
    """
    existing = checkpoint_dir(spark)
    if existing:
        spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    path = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` beside the session's checkpoints (shared storage on a cluster)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        return f"{base}/{name}-{os.urandom(6).hex()}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` beside the session's checkpoints and read it back.

    The rows are computed once, and a later job reads them from shared storage
    even when the executors that computed them are gone.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run jobs that don't need each other at the same time, so that short ones fill the cores a long one leaves free.

    Returns when all have ended; an error in one of them is raised then.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        # Each job gets its own copy of this thread's Spark properties, so that stopping a stream stops them too.
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in started:
        job.result()
