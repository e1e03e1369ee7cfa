"""Where jobs keep their intermediate and output files.

Everything a job writes (curated tables, the training frame, fitted models, stream
state) goes below the shared folder the cluster names in ``spark.checkpoint.dir``, so
that every executor can read it and nothing is lost with an executor. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which is
    then set as the session's checkpoint folder too. A cluster session without it is
    an error: a machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    root = tempfile.mkdtemp(prefix="fixcast-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/fixcast/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of job ``name`` for the input folder ``data_dir``, the same in every run."""
    return f"{shared_root(spark)}/fixcast/{name}/{_digest(data_dir.rstrip('/'))}"


def input_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Like ``job_dir``, but another folder once the input's files change.

    For results that later runs may reuse: file names, sizes and times of change tell
    whether the input is still the same.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [top]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return f"{job_dir(spark, name, data_dir)}/{_digest(' '.join(sorted(found)))}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]
