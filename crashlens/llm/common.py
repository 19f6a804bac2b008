"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's checkpoint folder.

    A local session without one gets a fresh temporary folder; a cluster without one
    is an error, because executors cannot read each other's local disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


_passing: list[list] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Tables that are :func:`stored` inside go when the block ends, apart from lasting ones.

    What is used later must be stored as lasting, because nothing else can be computed again.
    """
    _passing.append([])
    try:
        yield
    finally:
        for files, path in _passing.pop():
            files.delete(path, True)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without recomputing
    ``df``, and several readers share one computation.  The table goes when the
    application ends, or with the block of :func:`passing_tables` unless it is ``lasting``.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    if _passing and not lasting:
        _passing[-1].append((files, target))
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def training_row(doc_id: Column) -> Column:
    """True where a label may be learned from; the other fifth of the ids is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0
