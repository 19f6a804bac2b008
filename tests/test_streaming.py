"""Feed files ingested as they arrive, across a stop and restart."""

import os
import tempfile

import pytest

from crashlens.operators import clean
from crashlens.sources import store
from crashlens.streaming import ingest
from crashlens.streaming.ingest import read_ingested, start_feed_ingest
from tests.feeds import make_feed


def _land(feed, landing, name):
    feed.filter(feed.feed_file == name).coalesce(1).write.parquet(os.path.join(landing, name))


def test_ids_continue_across_files_and_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, target = os.path.join(run, "landing"), os.path.join(run, "target")
    rows = (
        [{"feed_file": "f1", "party_seq": s} for s in (2, 1, 2, 1)]
        + [{"feed_file": "f2", "party_seq": s} for s in (3, None, 1, 2)]
        + [{"feed_file": "f3", "party_seq": s} for s in (2, 1, 1)]
    )
    feed = make_feed(spark, rows)
    _land(feed, landing, "f1")
    _land(feed, landing, "f2")
    start_feed_ingest(spark, f"{landing}/*/*.parquet", target).awaitTermination()
    assert read_ingested(spark, target, "accidents").count() == 3

    # A restart with the same checkpoint resumes after the committed files.
    start_feed_ingest(spark, f"{landing}/*/*.parquet", target).awaitTermination()
    _land(feed, landing, "f3")
    start_feed_ingest(spark, f"{landing}/*/*.parquet", target).awaitTermination()

    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows_of(read_ingested(spark, target, "accidents")) == rows_of(clean.build_accidents(feed))
    assert rows_of(read_ingested(spark, target, "parties")) == rows_of(clean.build_parties(feed))


def test_csv_files_ingested_in_name_order(spark):
    from crashlens.sources.feed import read_party_csv
    from crashlens.streaming.ingest import start_csv_feed_ingest
    from tests.test_csv_source import _row, _write_cp950

    run = tempfile.mkdtemp(prefix="stream-csv-", dir="/tmp")
    landing, target = os.path.join(run, "landing"), os.path.join(run, "target")
    os.makedirs(landing)
    files = {
        "party-01.csv": [_row("2", "前段"), _row("1", "許功蓋路"), _row("2", "許功蓋路")],
        "party-02.csv": [_row("3", "碁恒街"), _row("1", "新案"), _row("", "新案")],
        "party-03.csv": [_row("1", "末案"), _row("1", "重送")],
    }
    _write_cp950(os.path.join(landing, "party-01.csv"), files["party-01.csv"])
    _write_cp950(os.path.join(landing, "party-02.csv"), files["party-02.csv"])
    start_csv_feed_ingest(spark, landing, target).awaitTermination()
    assert read_ingested(spark, target, "accidents").count() == 2
    _write_cp950(os.path.join(landing, "party-03.csv"), files["party-03.csv"])
    start_csv_feed_ingest(spark, landing, target).awaitTermination()

    whole = read_party_csv(spark, landing)

    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows_of(read_ingested(spark, target, "accidents")) == rows_of(clean.build_accidents(whole))
    assert rows_of(read_ingested(spark, target, "parties")) == rows_of(clean.build_parties(whole))
    assert [r.location for r in read_ingested(spark, target, "accidents").orderBy("accident_id").collect()] == [
        "許功蓋路", "新案", "末案", "重送"
    ]


def _three_files(spark):
    return make_feed(spark, [{"feed_file": f, "party_seq": s} for f in ("f1", "f2", "f3") for s in (2, 1, 1)])


def test_backlog_written_out_of_name_order(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    feed = _three_files(spark)
    for name in ("f3", "f1", "f2"):
        _land(feed, f"{run}/landing", name)
    start_feed_ingest(spark, f"{run}/landing/*/*.parquet", f"{run}/target").awaitTermination()
    got = read_ingested(spark, f"{run}/target", "parties").orderBy("accident_id").collect()
    assert sorted(got, key=repr) == sorted(clean.build_parties(feed).collect(), key=repr)


def test_stop_while_the_marker_is_written(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    feed, write = _three_files(spark), store.write_text

    def stopped(session, path, text):
        write(session, f"{path}.unfinished.draft", text[:5])
        raise KeyboardInterrupt("stopped for the test")

    monkeypatch.setattr(store, "write_text", stopped)
    with pytest.raises(KeyboardInterrupt):
        ingest.ingest_batch(spark, feed, 0, f"{run}/target")
    monkeypatch.setattr(store, "write_text", write)
    assert read_ingested(spark, f"{run}/target").count() == 0
    ingest.ingest_batch(spark, feed, 0, f"{run}/target")
    ingest.ingest_batch(spark, feed, 0, f"{run}/target")
    assert read_ingested(spark, f"{run}/target").count() == 6


def test_second_checkpoint_on_a_target_fails(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    ingest.ingest_batch(spark, _three_files(spark), 0, f"{run}/target", stream="one")
    with pytest.raises(ingest.StreamMismatchError):
        ingest.ingest_batch(spark, _three_files(spark), 0, f"{run}/target", stream="two")
