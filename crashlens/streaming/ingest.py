"""Ingest feed files as they arrive, appending accidents and parties.

Feed files are either Parquet files carrying ``feed_file`` and ``row_no``
(:func:`start_feed_ingest`) or raw police CSV exports
(:func:`start_csv_feed_ingest`).  Each micro-batch holds one or more new files.  Accident ids continue
across batches: the id counter after a batch (the number of start rows numbered
so far) is the base of the next batch, and rows at the head of a file that
continue the previous file's last accident get that accident's id, exactly as in
a batch build over the whole feed.  All files that wait form one batch, whatever the
order they were copied in; a file that sorts before an already ingested position
fails its batch.  A target belongs to one checkpoint: a stream with another one would
number its batches anew, so it fails instead of skipping files.

Exactly once, without deleting anything: a batch writes its rows into a fresh
attempt folder and then creates a commit marker naming that attempt, the id
counter and the last feed position.  Readers only read committed attempts.  A
batch replayed after a restart finds its marker and is skipped; an attempt that
stopped before its marker is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from crashlens.operators import clean
from crashlens.sources import schemas, store
from crashlens.sources.feed import CP950, conform_feed, read_party_csv

COMMITS = "_commits"
# The fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
TABLES = ("accidents", "parties")


class StreamMismatchError(ValueError):
    """A target already holds what a stream with another checkpoint ingested."""


class FeedOrderError(ValueError):
    """A feed file arrived after a file that sorts behind it."""


def _commit_path(target: str, batch_id: int) -> str:
    return store.join(target, COMMITS, f"{batch_id:012d}.json")


def committed_batches(spark: SparkSession, target: str) -> list[dict]:
    names = [n for n in store.list_names(spark, store.join(target, COMMITS)) if n.endswith(".json")]
    if not names:
        return []
    commits = [json.loads(store.read_text(spark, store.join(target, COMMITS, n))) for n in names]
    return sorted(commits, key=lambda c: c["batch_id"])


def _last_commit(spark: SparkSession, target: str, stream: str | None) -> dict:
    """The latest commit; only its marker is read.  Fails if another stream made it."""
    names = [n for n in store.list_names(spark, store.join(target, COMMITS)) if n.endswith(".json")]
    if not names:
        return {"batch_id": -1, "accidents_after": 0, "last_file": None, "last_row": None}
    commit = json.loads(store.read_text(spark, store.join(target, COMMITS, names[-1])))
    if commit.get("stream") != stream:
        raise StreamMismatchError(f"{target} was filled by the stream with checkpoint {commit.get('stream')}")
    return commit


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, stream: str | None = None) -> None:
    """Number one micro-batch of feed rows after the committed ones and append it."""
    last = _last_commit(spark, target, stream)
    if batch_id > last["batch_id"]:
        _append_rows(spark, conform_feed(batch), batch_id, target, last, stream)


def ingest_csv_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    target: str,
    encoding: str = CP950,
    stream: str | None = None,
) -> None:
    """Read the CSV files that arrived in one micro-batch, then number and append their rows.

    Only file paths travel through the stream; the rows are read by the header-aware CSV reader, which
    rebuilds each row's line number within its file.
    """
    last = _last_commit(spark, target, stream)
    if batch_id <= last["batch_id"]:
        return
    paths = sorted(r["path"] for r in files.select("path").collect())
    if paths:
        _append_rows(spark, read_party_csv(spark, paths, encoding), batch_id, target, last, stream)


def _append_rows(
    spark: SparkSession, feed: DataFrame, batch_id: int, target: str, state: dict, stream: str | None
) -> None:
    rows = feed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = rows.agg(
            F.count_if(F.col("party_seq") == 1).alias("starts"),
            F.min(F.struct("feed_file", "row_no")).alias("first"),
            F.max(F.struct("feed_file", "row_no")).alias("last"),
        ).first()
        if summary["first"] is None:
            return
        first, last = summary["first"], summary["last"]
        if state["last_file"] is not None and (first["feed_file"], first["row_no"]) <= (
            state["last_file"],
            state["last_row"],
        ):
            raise FeedOrderError(
                f"feed file {first['feed_file']} arrived after {state['last_file']} had been ingested"
            )
        base = int(state["accidents_after"])
        attempt = uuid.uuid4().hex
        out = {
            "accidents": clean.build_accidents(rows, base=base),
            "parties": clean.build_parties(rows, base=base),
        }
        for table, df in out.items():
            store.write_table(df, store.join(target, table, f"batch_id={batch_id}", f"attempt={attempt}"))
        commit = {
            "batch_id": batch_id,
            "attempt": attempt,
            "accidents_after": base + int(summary["starts"]),
            "last_file": last["feed_file"],
            "last_row": int(last["row_no"]),
            "stream": stream,
        }
        store.write_text(spark, _commit_path(target, batch_id), json.dumps(commit))
    finally:
        rows.unpersist()


def _limited(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    return reader if files is None else reader.option("maxFilesPerTrigger", files)


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet feed files under ``landing`` (a path or glob).

    All waiting files form one batch, unless ``max_files_per_trigger`` takes fewer, the
    oldest first; then they must have been written in name order.  With ``available_now``
    the query processes what has arrived and stops.
    """
    checkpoint = checkpoint or store.join(target, "_checkpoint")
    reader = spark.readStream.schema(schemas.FEED_SCHEMA).option("latestFirst", "false")
    stream = _limited(reader, max_files_per_trigger).parquet(landing)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(spark, df, batch_id, target, checkpoint)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_csv_feed_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    encoding: str = CP950,
) -> StreamingQuery:
    """Start the stream over raw police CSV files (``*.csv``) arriving under ``landing``.

    The stream tracks file arrivals only; each micro-batch reads its files with
    :func:`crashlens.sources.feed.read_party_csv`, so columns are picked by
    header and text is decoded as cp950.
    """
    checkpoint = checkpoint or store.join(target, "_checkpoint")
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    arrivals = _limited(reader.option("latestFirst", "false"), max_files_per_trigger).load(landing).select("path")
    writer = arrivals.writeStream.foreachBatch(
        lambda df, batch_id: ingest_csv_batch(spark, df, batch_id, target, encoding, checkpoint)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str, table: str = "accidents") -> DataFrame:
    """The committed rows of ``accidents`` or ``parties``."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}")
    commits = committed_batches(spark, target)
    schema = schemas.ACCIDENTS_SCHEMA if table == "accidents" else schemas.PARTIES_SCHEMA
    if not commits:
        return spark.createDataFrame([], schema)
    paths = [store.join(target, table, f"batch_id={c['batch_id']}", f"attempt={c['attempt']}") for c in commits]
    return spark.read.schema(schema).parquet(*paths)
