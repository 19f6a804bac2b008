"""Reading the raw party feed and the two code lists.

A feed folder holds three Parquet tables: ``party_feed``, ``cause_code_list`` and
``vehicle_code_list``.  The police export itself is a headed CSV in Big5/cp950;
:func:`read_party_csv` reads it and rebuilds the same ``(feed_file, row_no)``
source position that the Parquet feed carries, because an accident is defined by
row order alone.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources import schemas, store

PARTY_FEED = "party_feed"
CAUSE_CODE_LIST = "cause_code_list"
VEHICLE_CODE_LIST = "vehicle_code_list"


class MissingColumnsError(ValueError):
    """The input lacks columns the analytics need."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def require_columns(df: DataFrame, required, what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def conform_feed(df: DataFrame) -> DataFrame:
    """Pick the feed columns by name, in declared order and types.

    Extra columns (lighting, road surface, free remarks) are not carried; a
    missing column fails with a message naming it.
    """
    require_columns(df, [n for n, _ in schemas.FEED_COLUMNS], "party feed")
    return df.select([F.col(n).cast(t).alias(n) for n, t in schemas.FEED_COLUMNS])


def read_party_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw party feed of a feed folder with declared column types."""
    return conform_feed(spark.read.parquet(table_path(folder, PARTY_FEED)))


def read_whole_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with declared types, and after them the columns that the analytics don't use."""
    df = spark.read.parquet(table_path(folder, PARTY_FEED))
    declared = [F.col(n).cast(t).alias(n) for n, t in schemas.FEED_COLUMNS]
    require_columns(df, [n for n, _ in schemas.FEED_COLUMNS], "party feed")
    return df.select(*declared, *[F.col(f"`{c}`") for c in df.columns if c not in dict(schemas.FEED_COLUMNS)])


def read_cause_codes(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, CAUSE_CODE_LIST))
    require_columns(df, ["code", "label"], "cause code list")
    return df.select(F.col("code").cast("int"), F.col("label").cast("string"))


def read_vehicle_codes(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, VEHICLE_CODE_LIST))
    require_columns(df, ["code", "label"], "vehicle code list")
    return df.select(F.col("code").cast("string"), F.col("label").cast("string"))


# Java's "Big5" decoder silently corrupts the cp950 extension characters; the
# Windows code page 950 decoder reads them.  Spark 4 hides legacy charsets unless
# spark.sql.legacy.javaCharsets is on.
CP950 = "x-windows-950"


def read_party_csv(
    spark: SparkSession, paths: str | list[str], encoding: str = CP950, headers: dict | None = None
) -> DataFrame:
    """Read police CSV exports into the feed schema, keeping file order.

    Columns are picked by each file's own header, in any order; extra columns are
    ignored.  Files with equal headers are read together.  A quote inside quoted text
    is doubled.
    ``feed_file`` is the file name and ``row_no`` the 1-based data line within
    that file.  Lines are numbered without collecting anything: each input split
    is a contiguous byte range of one file, so a row's line is its position inside
    the split plus the row counts of the earlier splits of the same file.
    """
    headers = headers or schemas.CSV_HEADERS
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    groups: dict[str, list[str]] = {}
    for path in sorted(r["path"] for r in spark.read.format("binaryFile").load(paths).select("path").collect()):
        groups.setdefault(store.first_line(spark, path, encoding), []).append(path)
    if not groups:
        raise FileNotFoundError(f"no CSV files under {paths}")
    parts = [_scan_csv(spark, files, encoding, headers) for files in groups.values()]
    scanned = reduce(DataFrame.unionByName, parts)
    splits = scanned.groupBy("_path", "_split").agg(
        F.min("_rowid").alias("_first_rowid"), F.count(F.lit(1)).alias("_rows")
    )
    by_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(by_file), F.lit(0)))
    # One row per input split, so the rows themselves stay where they were read.
    positioned = scanned.join(F.broadcast(splits.drop("_rows")), ["_path", "_split"]).withColumn(
        "row_no", F.col("_rows_before") + F.col("_rowid") - F.col("_first_rowid") + 1
    )
    return conform_feed(_parse_csv_values(positioned))


def _scan_csv(spark: SparkSession, files: list[str], encoding: str, headers: dict) -> DataFrame:
    """Text columns of files that share one header, with each row's place in its input split."""
    raw = (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(files)
    )
    present = set(raw.columns)
    missing = [h for h in headers.values() if h not in present]
    if missing:
        raise MissingColumnsError(f"party feed CSV lacks required column(s): {', '.join(missing)}")
    # The place is fixed at the scan, before any exchange.
    return raw.select(
        *[F.col(f"`{h}`").alias(n) for n, h in headers.items()],
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("feed_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_rowid"),
    )


def _parse_csv_values(df: DataFrame) -> DataFrame:
    """CSV text to typed values; integer columns accept '108.0' style text.

    Text columns are kept as read: an empty field is NULL, a quoted empty field
    an empty string.
    """
    out = df
    for name, dtype in schemas.FEED_COLUMNS:
        if name in schemas.POSITION_COLUMNS or name not in df.columns:
            continue
        text = F.trim(F.col(name)) if dtype.typeName() != "string" else F.col(name)
        if dtype.typeName() == "integer":
            as_double = F.nullif(text, F.lit("")).cast("double")
            value = F.when(
                as_double != F.floor(as_double),
                F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), text)),
            ).otherwise(as_double.cast("int"))
        elif dtype.typeName() == "double":
            value = F.nullif(text, F.lit("")).cast("double")
        else:
            continue
        out = out.withColumn(name, value)
    return out
