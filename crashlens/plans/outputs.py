"""Where jobs store their files when the caller names no folder.

The root is the session setting ``crashlens.output.dir`` if set, else the
cluster's shared ``spark.checkpoint.dir``.  Only a ``local`` session without
either falls back to a fresh temporary folder; on a cluster a machine-local
folder would not be shared, so the job fails and asks for a setting.  Below it, each feed folder gets its
own subfolder (a digest of its path) and each job a folder of its own, inside
which :mod:`crashlens.sources.store` keeps published versions.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from crashlens.sources.store import join


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("crashlens.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="crashlens-out-")
        spark.conf.set("crashlens.output.dir", root)
    if not root:
        raise ValueError("set crashlens.output.dir or spark.checkpoint.dir to a shared folder for job outputs")
    return root


def feed_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def job_folder(spark: SparkSession, folder: str, job: str, target: str | None = None) -> str:
    """``target`` if given, else the job's folder for this feed under the output root."""
    return target or join(output_root(spark), "crashlens", feed_key(folder), job)
