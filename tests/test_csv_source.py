"""The police CSV export in cp950, split across files and input splits."""

import os
import tempfile

from crashlens.sources import schemas
from crashlens.sources.feed import read_party_csv


def _write_cp950(path, rows):
    headers = [schemas.CSV_HEADERS[n] for n in schemas.CSV_HEADERS] + ["天候代碼說明"]
    lines = [",".join(headers)]
    for r in rows:
        lines.append(",".join(r + ["extra"]))
    with open(path, "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("cp950"))


def _row(seq, place, vehicle="C03", age="30.0"):
    # Invented values in the export's layout; the place names exercise
    # backslash trail bytes (許功蓋) and cp950 extension characters (碁恒).
    values = {
        "roc_year": "113", "month": "5", "day": "21", "hour": "22", "minute": "41", "severity_code": "2",
        "district": "11雲峰區", "location": place, "deaths_24h": "0", "deaths_2_30d": "0", "injuries": "1",
        "weather_code": "8", "speed_limit": "50", "lon": "121.5", "lat": "25.0", "party_seq": seq,
        "vehicle_code": vehicle, "gender_code": "1", "age": age, "injury_code": "3",
        "cause_code_individual": "47", "cause_code_main": "", "drinking_code": "2", "license_code": "1",
        "hit_and_run_code": "2",
    }
    return [values[n] for n in schemas.CSV_HEADERS]


def test_cp950_feed_keeps_text_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="csvfeed-", dir="/tmp")
    first = [_row("1", "許功蓋路"), _row("2", "碁恒街口")] + [_row(str(1 + i % 3), f"路{i}") for i in range(300)]
    second = [_row("2", "續行"), _row("1", "新案", vehicle="")]
    _write_cp950(os.path.join(folder, "party-01.csv"), first)
    _write_cp950(os.path.join(folder, "party-02.csv"), second)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        feed = read_party_csv(spark, folder)
        got = feed.orderBy("feed_file", "row_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [f.name for f in feed.schema.fields] == [n for n, _ in schemas.FEED_COLUMNS]
    assert len(got) == len(first) + len(second)
    assert [(r.feed_file, r.row_no) for r in got[:2]] == [("party-01.csv", 1), ("party-01.csv", 2)]
    assert got[0].location == "許功蓋路" and got[1].location == "碁恒街口"
    assert [r.row_no for r in got if r.feed_file == "party-01.csv"] == list(range(1, len(first) + 1))
    assert [r.location for r in got[-2:]] == ["續行", "新案"]
    assert got[-1].vehicle_code is None and got[0].cause_code_main is None
    assert got[0].party_seq == 1 and got[0].age == 30.0 and got[0].speed_limit == 50.0


def test_missing_header_fails_clearly(spark):
    folder = tempfile.mkdtemp(prefix="csvfeed-", dir="/tmp")
    path = os.path.join(folder, "bad.csv")
    with open(path, "wb") as fh:
        fh.write("發生年度,發生月\r\n113,5\r\n".encode("cp950"))
    import pytest

    with pytest.raises(ValueError, match="發生日"):
        read_party_csv(spark, folder)


def test_each_file_keeps_its_own_column_order_and_quotes(spark):
    """Two made-up files; the second has its columns reversed and doubled quotes in a text."""
    folder = tempfile.mkdtemp(prefix="csvfeed-", dir="/tmp")
    _write_cp950(os.path.join(folder, "a.csv"), [_row("1", "東路")])
    names = list(schemas.CSV_HEADERS)
    values = dict(zip(names, _row("1", '"He said ""X"" here"')))
    lines = [",".join(schemas.CSV_HEADERS[n] for n in reversed(names)), ",".join(values[n] for n in reversed(names))]
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("cp950"))
    rows = read_party_csv(spark, folder).orderBy("feed_file").collect()
    assert [(r.feed_file, r.month, r.day, r.hour, r.location) for r in rows] == [
        ("a.csv", 5, 21, 22, "東路"),
        ("b.csv", 5, 21, 22, 'He said "X" here'),
    ]


def test_rows_are_numbered_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="csvfeed-", dir="/tmp")
    _write_cp950(os.path.join(folder, "a.csv"), [_row("1", "東路"), _row("2", "西路")])
    plan = read_party_csv(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
