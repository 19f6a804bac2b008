"""The stored star schema: accidents, parties, cause_codes, vehicle_codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources import schemas, store

STAR_TABLES = ("accidents", "parties", "cause_codes", "vehicle_codes")
STAR_SCHEMAS = {
    "accidents": schemas.ACCIDENTS_SCHEMA,
    "parties": schemas.PARTIES_SCHEMA,
    "cause_codes": schemas.CAUSE_CODES_SCHEMA,
    "vehicle_codes": schemas.VEHICLE_CODES_SCHEMA,
}


def write_accidents(accidents: DataFrame, path: str) -> None:
    """Store an accident table by year and month.

    Tasks take ranges of (year, month, accident_id) of like size, so the number of files
    follows the data, a busy month is split over several tasks, and row groups have tight
    statistics on the id.
    """
    order = ["year", "month", "accident_id"]
    store.write_table(accidents.repartitionByRange(*order).sortWithinPartitions(*order), path, "year", "month")


def write_star_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, beside: dict[str, DataFrame] | None = None
) -> str:
    """Store the four tables, and those in ``beside``, as a new published version; returns its folder.

    ``accidents`` is partitioned by year and month, so month filters prune files.
    """
    missing = [t for t in STAR_TABLES if t not in tables]
    if missing:
        raise ValueError(f"star schema lacks table(s): {', '.join(missing)}")
    version = store.new_version(target)
    folder = store.join(target, version)
    write_accidents(tables["accidents"].select(*schemas.ACCIDENT_COLUMNS), store.join(folder, "accidents"))
    store.write_table(tables["parties"].select(*schemas.PARTY_COLUMNS), store.join(folder, "parties"))
    tables["cause_codes"].coalesce(1).write.mode("errorifexists").parquet(store.join(folder, "cause_codes"))
    tables["vehicle_codes"].coalesce(1).write.mode("errorifexists").parquet(store.join(folder, "vehicle_codes"))
    for name, df in (beside or {}).items():
        store.write_table(df, store.join(folder, name))
    store.publish(spark, target, version)
    return folder


def read_star_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The four tables of the current version; fails naming any missing table."""
    version = store.current_version(spark, target)
    if version is None:
        raise store.NotBuiltError(
            f"star schema not built under {target}: missing table(s) {', '.join(STAR_TABLES)}"
        )
    folder = store.join(target, version)
    missing = [t for t in STAR_TABLES if not store.exists(spark, store.join(folder, t))]
    if missing:
        raise store.NotBuiltError(f"star schema under {folder} is missing table(s): {', '.join(missing)}")
    out = {}
    for t in STAR_TABLES:
        df = spark.read.schema(STAR_SCHEMAS[t]).parquet(store.join(folder, t))
        out[t] = df.select([f.name for f in STAR_SCHEMAS[t].fields])
    return out
