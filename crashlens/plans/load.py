"""Loading: the raw feed, its cleaning steps, and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import accident_ids, clean, deliveries, repair
from crashlens.plans import tables
from crashlens.plans.outputs import job_folder
from crashlens.sources import store
from crashlens.sources.feed import conform_feed, read_whole_feed
from crashlens.sources.star import STAR_TABLES, read_star_tables, write_accidents, write_star_tables


def read_party_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with declared types and its (feed_file, row_no) position."""
    return tables.feed(spark, folder)


def assign_accident_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the accident id rebuilt from feed order."""
    numbered = accident_ids.assign_accident_id(tables.feed(spark, folder).select("feed_file", "row_no", "party_seq"))
    return numbered.select("feed_file", "row_no", "party_seq", "accident_id")


def derive_date(spark: SparkSession, folder: str) -> DataFrame:
    return clean.derive_date(tables.feed(spark, folder))


def derive_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return clean.derive_weekday(tables.feed(spark, folder))


def classify_time_period(spark: SparkSession, folder: str) -> DataFrame:
    return clean.classify_time_period(tables.feed(spark, folder))


def null_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    return clean.null_invalid_values(tables.feed(spark, folder))


def vehicle_category(spark: SparkSession, folder: str) -> DataFrame:
    return clean.vehicle_category(tables.feed(spark, folder))


def derive_flags(spark: SparkSession, folder: str) -> DataFrame:
    return clean.derive_flags(tables.feed(spark, folder))


def cast_codes(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cast_codes(tables.feed(spark, folder))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clean.decode_labels(tables.feed(spark, folder))


def build_accidents(spark: SparkSession, folder: str) -> DataFrame:
    return tables.accidents(spark, folder)


def build_parties(spark: SparkSession, folder: str) -> DataFrame:
    return tables.parties(spark, folder)


def code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle dimension with categories; the cause dimension is stored beside it.

    The newest version under the job folder ``dimensions`` holds both, as ``cause_codes``
    and ``vehicle_codes``.
    """
    causes, vehicles = tables.dimensions(spark, folder)
    out = job_folder(spark, folder, "dimensions")
    version = store.new_version(out)
    causes.write.parquet(store.join(out, version, "cause_codes"))
    vehicles.write.parquet(store.join(out, version, "vehicle_codes"))
    store.publish(spark, out, version)
    return vehicles


def cause_codes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.dimensions(spark, folder)[0]


def star_tables(spark: SparkSession, folder: str, feed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four tables of the folder's feed, or of ``feed`` in its place."""
    feed = tables.feed(spark, folder) if feed is None else feed
    causes, vehicles = tables.dimensions(spark, folder)
    return {
        "accidents": clean.build_accidents(feed),
        "parties": clean.build_parties(feed),
        "cause_codes": causes,
        "vehicle_codes": vehicles,
    }


def _stored_counts(spark: SparkSession, stored: str) -> DataFrame:
    """Rows stored per table, counted from the written files."""
    counts = [
        spark.read.parquet(f"{stored}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the four star tables as a new published version; rows per table.

    Earlier versions are never read again once this one is published, so the
    stored star is replaced completely and a rerun stores identical data.
    """
    stored = write_star_tables(spark, star_tables(spark, folder), job_folder(spark, folder, "star", target))
    return _stored_counts(spark, stored)


def build_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole load job: validate the feed, build and store the star schema."""
    return write_star(spark, folder, target)


def load_screened_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole load job for dirty deliveries: quarantine what would break the load, load the rest.

    The newest version under the job folder ``screened`` holds the star tables of all accepted
    rows, ``quarantine`` (the other rows, with the tests they fail) and ``screening``, the
    returned report per feed file and test.  Accident ids are counted anew over the accepted rows.
    """
    out = job_folder(spark, folder, "screened", target)
    causes, vehicles = tables.dimensions(spark, folder)
    tested = store.working_table(deliveries.tested_feed(read_whole_feed(spark, folder), causes, vehicles), out)
    blocked = store.working_table(deliveries.blocked_accidents(tested), out)
    screened = store.working_table(deliveries.screen_feed(tested, blocked), out)
    accepted = conform_feed(screened.filter(~F.col("quarantined")))
    beside = {
        "quarantine": screened.filter("quarantined").drop("quarantined"),
        "screening": deliveries.screening_report(screened),
    }
    stored = write_star_tables(spark, star_tables(spark, folder, accepted), out, beside)
    return spark.read.parquet(store.join(stored, "screening"))


def deduplicate_accidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole job that finds accidents delivered more than once and stores the facts without the repeats.

    The newest version under the job folder ``distinct`` holds ``accidents`` and ``parties`` of the
    first deliveries, ``repeats`` (each dropped id with the id kept instead) and ``deliveries``,
    the returned row per distinct accident.
    """
    out = job_folder(spark, folder, "distinct", target)
    version = store.new_version(out)
    numbered = store.working_table(accident_ids.assign_accident_id(read_whole_feed(spark, folder)), out)
    digests = store.working_table(deliveries.accident_digests(numbered), out)

    def kept(name: str, df: DataFrame) -> DataFrame:
        store.write_table(df, store.join(out, version, name))
        return spark.read.schema(df.schema).parquet(store.join(out, version, name))

    suspects = store.working_table(deliveries.suspected_repeats(digests), out)
    repeats = kept("repeats", deliveries.repeated_accidents(numbered, digests, suspects))
    first = numbered.filter("accident_id > 0").join(repeats, "accident_id", "left_anti")
    kept("accidents", clean.accident_projection(first.filter("party_seq = 1")))
    kept("parties", clean.party_projection(first))
    found = kept("deliveries", deliveries.distinct_accidents(digests, repeats))
    store.publish(spark, out, version)
    return found


def repair_accidents(spark: SparkSession, folder: str, target: str | None = None, **plausible) -> DataFrame:
    """Store the accident table with repaired districts and coordinates, in place of the previous one.

    The newest version under the job folder ``repaired`` holds it as ``accidents``, with
    ``coord_source`` beside the usual columns.  Returns the repaired values.
    """
    out = job_folder(spark, folder, "repaired", target)
    version = store.new_version(out)
    accidents = store.working_table(tables.accidents(spark, folder), out)
    write_accidents(repair.repair_accidents(accidents, **plausible), store.join(out, version, "accidents"))
    store.publish(spark, out, version)
    stored = spark.read.parquet(store.join(out, version, "accidents"))
    return stored.select("accident_id", "district", "lon", "lat", "coord_source")


def _delivery_digest(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """One row that tells deliveries apart: their rows and sums of hashes, with those of the code lists."""
    sums = []
    for df in (feed, *tables.dimensions(spark, folder)):
        columns = [F.col(f"`{c}`") for c in df.columns]
        digest = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
        sums.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(digest).alias("digest")))
    return sums[0].unionByName(sums[1]).unionByName(sums[2])


def _stored_states(spark: SparkSession, target: str, current: str) -> DataFrame:
    """The accident states of the stored star; a version that has only positions gets them from its accidents."""
    if store.exists(spark, store.join(current, "states")):
        return spark.read.parquet(store.join(current, "states"))
    positions = spark.read.parquet(store.join(current, "positions"))
    return deliveries.accident_states(read_star_tables(spark, target)["accidents"].join(positions, "accident_id"))


def apply_delivery(spark: SparkSession, feed: DataFrame, folder: str, target: str) -> DataFrame:
    """Bring the stored star up to ``feed`` and log the accidents that are new or changed.

    An accident is the same in two deliveries if it starts at the same place of the feed, so
    ids may shift.  The version holds the four tables, each accident's ``states``, the
    ``delivery`` it came from and the returned ``changes``.  A delivery that is already stored changes and logs nothing.
    ``folder`` has the code lists.
    """
    digest = _delivery_digest(spark, feed, folder).collect()
    earlier = None
    if store.current_version(spark, target):
        current = store.current_folder(spark, target, "star schema")
        earlier = _stored_states(spark, target, current)
        stored = spark.read.parquet(store.join(current, "delivery")).collect()
        if sorted(map(str, stored)) == sorted(map(str, digest)):
            return spark.read.parquet(store.join(current, "changes")).limit(0)
    starts = accident_ids.number_first_parties(feed)
    accidents = store.working_table(clean.accident_projection(starts, "feed_file", "row_no"), target)
    states = deliveries.accident_states(accidents)
    beside = {
        "states": states,
        "delivery": spark.createDataFrame(digest, "rows long, digest decimal(38,0)"),
        "changes": deliveries.changed_accidents(states, states.limit(0) if earlier is None else earlier),
    }
    revised = star_tables(spark, folder, feed) | {"accidents": accidents.drop("feed_file", "row_no")}
    return spark.read.parquet(store.join(write_star_tables(spark, revised, target, beside), "changes"))


def read_star(spark: SparkSession, star_folder: str) -> DataFrame:
    """The stored accidents table; fails naming any missing star table."""
    return read_star_tables(spark, star_folder)["accidents"]
