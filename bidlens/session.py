"""Where jobs keep intermediate and output folders: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write models, streaming checkpoints and outputs below it, so that every
    executor and a restarted driver see the same files. The setting is read from the
    session; it must be set by whoever starts the cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, for one named job and data set."""
    return os.path.join(shared_dir(spark), "bidlens", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder (a random suffix keeps runs apart)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def data_key(data_dir: str) -> str:
    """A short, stable folder name for a data folder, so outputs of different inputs stay apart."""
    import hashlib

    norm = os.path.normpath(data_dir)
    return f"{os.path.basename(norm)}-{hashlib.md5(norm.encode()).hexdigest()[:8]}"
