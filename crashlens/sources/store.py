"""Versioned, atomically published output folders.

A job never deletes or overwrites an existing output.  Each run writes its
tables into a fresh version folder under the target and, once every table is
complete, creates an empty marker file under ``_published/``.  Readers open the
latest published version, so a rerun replaces the previous output completely
and atomically, and a job that stops half-way leaves the published version
untouched.  Old versions stay until an operator removes them.

File-system access goes through Hadoop's ``FileSystem`` of the Spark session, so
the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


class NotBuiltError(FileNotFoundError):
    """A stored output that a reader needs does not exist."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def join(*parts: str) -> str:
    return "/".join(s.rstrip("/") if i == 0 else s.strip("/") for i, s in enumerate(parts))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version(target: str) -> str:
    """A fresh version folder name that sorts after every earlier one."""
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, target: str, version: str) -> None:
    """Make ``version`` the current output of ``target``."""
    fs, p = _fs(spark, join(target, PUBLISHED, version))
    fs.create(p, False).close()


def current_version(spark: SparkSession, target: str) -> str | None:
    names = [n for n in list_names(spark, join(target, PUBLISHED)) if n.startswith("v-")]
    return names[-1] if names else None


def current_folder(spark: SparkSession, target: str, what: str) -> str:
    version = current_version(spark, target)
    if version is None:
        raise NotBuiltError(f"no {what} has been stored under {target}")
    return join(target, version)


def write_table(df: DataFrame, path: str, *partitions: str) -> None:
    """Store ``df`` at a new path, compressed well: facts are written once and moved often."""
    df.write.mode("errorifexists").partitionBy(*partitions).option("compression", "zstd").parquet(path)


def working_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` under ``folder`` and read it back, so that several readers share one computation.

    It survives lost executors and goes when the application ends.
    """
    spark = df.sparkSession
    path = join(folder, f"working-{uuid.uuid4().hex}")
    write_table(df, path)
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file at a new path.

    The text goes to a temporary name first and then gets its own, so the file is
    either absent or whole, even if the writer stops half-way.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, p):
        raise OSError(f"could not name {path}")


def first_line(spark: SparkSession, path: str, encoding: str) -> str:
    """The first line of a text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        io = spark._jvm.java.io
        return str(io.BufferedReader(io.InputStreamReader(stream, encoding)).readLine() or "")
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file (a marker or a summary) on the driver."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
