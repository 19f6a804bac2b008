"""Combinations of circumstances in which accidents turn fatal unusually often."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C

CONDITIONS = ("is_rain", "is_weekend", "time_period", "vehicle_group", "speed_limit", "age_group", "cause_code")


def circumstances(accidents: DataFrame) -> DataFrame:
    """The conditions of each accident and whether it was fatal; ``accidents`` also carries ``age``."""
    return accidents.select(
        "is_fatal",
        "is_rain",
        C.weekend_flag("weekday").alias("is_weekend"),
        "time_period",
        C.vehicle_group(C.vehicle_category("first_vehicle_code")).alias("vehicle_group"),
        "speed_limit",
        C.age_band(C.valid_age(C.whole_int("age"))).alias("age_group"),
        "cause_code",
    )


def _key():
    """One text per combination: columns without a condition are left out of it."""
    return F.to_json(F.struct(*CONDITIONS))


def fatal_combinations(frame: DataFrame, min_fatal: int = 5, most: int = 3) -> DataFrame:
    """Combinations of up to ``most`` conditions deadlier than each of their parts.

    Accidents are first counted by all conditions at once, and only these counts are spread
    over the combinations.  A part is met by at least as many fatal accidents as the whole, so
    dropping rare combinations keeps all parts of the others.
    """
    known = frame.groupBy(*CONDITIONS).agg(F.count(F.lit(1)).alias("n"), F.sum("is_fatal").alias("fatal"))
    overall = known.agg(F.struct(F.sum("n").alias("n"), F.sum("fatal").alias("fatal")).alias("all")).scalar()
    chosen = [set(c) for size in range(1, most + 1) for c in combinations(CONDITIONS, size)]
    spread = F.array(
        *[
            F.when(
                F.forall(F.array(*[F.col(c).isNotNull() for c in CONDITIONS if c in some]), lambda known: known),
                F.struct(*[(F.col(c) if c in some else F.lit(None).cast(known.schema[c].dataType)).alias(c) for c in CONDITIONS]),
            )
            for some in chosen
        ]
    )
    counted = (
        known.select(F.explode(F.array_compact(spread)).alias("c"), "n", "fatal")
        .groupBy(*[F.col(f"c.{c}").alias(c) for c in CONDITIONS])
        .agg(F.sum("n").alias("n"), F.sum("fatal").alias("fatal"))
        .filter(F.col("fatal") >= min_fatal)
        .withColumn("conditions", sum(F.col(c).isNotNull().cast("int") for c in CONDITIONS))
        .withColumn("key", _key())
    )
    # The parts of a combination: every choice of some of its conditions, as bits of a number.
    choices = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.col("conditions")) - 2)
    parts = counted.filter("conditions > 1").withColumn("choice", F.explode(choices))
    kept, place = {}, F.lit(0)
    for c in CONDITIONS:
        bit = F.call_function("shiftright", F.col("choice"), place).bitwiseAND(1) == 1
        kept[c] = F.when(bit, F.col(c))
        place = place + F.col(c).isNotNull().cast("int")
    parts = parts.select(F.col("key").alias("whole"), "n", "fatal", *[v.alias(c) for c, v in kept.items()])
    shares = counted.select("key", F.col("n").alias("part_n"), F.col("fatal").alias("part_fatal"))
    explained = (
        parts.withColumn("key", _key())
        .join(shares, "key")
        .filter("fatal * part_n <= part_fatal * n")
        .select(F.col("whole").alias("key"))
    )
    return (
        counted.withColumn("all", overall)
        .filter("fatal * all.n > all.fatal * n")
        .join(explained, "key", "left_anti")
        .select(*CONDITIONS, "conditions", "n", "fatal", F.expr("(fatal / n) / (all.fatal / all.n)").alias("lift"))
    )
