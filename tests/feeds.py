"""Small hand-built feeds for unit tests (invented rows, not real accidents)."""

from __future__ import annotations

from crashlens.sources import schemas

DEFAULTS = {
    "feed_file": "f1.csv",
    "roc_year": 113,
    "month": 3,
    "day": 4,
    "hour": 8,
    "minute": 30,
    "severity_code": 2,
    "district": "01青禾區",
    "location": "曦蔚路一段",
    "deaths_24h": 0,
    "deaths_2_30d": 0,
    "injuries": 1,
    "weather_code": 8,
    "speed_limit": 50.0,
    "lon": 121.5,
    "lat": 25.0,
    "party_seq": 1,
    "vehicle_code": "C03",
    "gender_code": 1.0,
    "age": 30.0,
    "injury_code": 3.0,
    "cause_code_individual": 47.0,
    "cause_code_main": 47.0,
    "drinking_code": 2.0,
    "license_code": 1.0,
    "hit_and_run_code": 2.0,
}


def make_feed(spark, rows):
    """Rows are dicts overriding DEFAULTS; row_no defaults to the position in its file."""
    out, seen = [], {}
    for r in rows:
        d = dict(DEFAULTS)
        d.update(r)
        seen[d["feed_file"]] = seen.get(d["feed_file"], 0) + 1
        d.setdefault("row_no", seen[d["feed_file"]])
        out.append(tuple(d[n] for n, _ in schemas.FEED_COLUMNS))
    return spark.createDataFrame(out, schemas.FEED_SCHEMA)
