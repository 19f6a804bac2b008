"""Who collides with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import codes
from crashlens.functions import columns as C
from crashlens.functions.numeric import pct_half_up
from crashlens.operators.accident_ids import DEFAULT_BLOCK_ROWS, assign_accident_id

ALONE = "none"
CATEGORIES = sorted({*codes.VEHICLE_CATEGORY_BY_PREFIX.values(), codes.OTHER_VEHICLE})


def vehicle_conflicts(feed: DataFrame, cause_code: int | None = None, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Accidents by vehicle category of the first party and of the other parties.

    An accident counts once for each distinct category among its other parties, or under
    'none' without any.  Those categories are gathered as one number per accident, a bit for
    each (bit 0: no category), which adds up before the shuffle.  ``pct`` is the share of all
    accidents with that first category.
    """
    rows = feed.select(
        "feed_file",
        "row_no",
        "party_seq",
        C.vehicle_category("vehicle_code").alias("category"),
        C.fatal_flag("deaths_24h", "deaths_2_30d").alias("is_fatal"),
        "injuries",
        "cause_code_individual",
    )
    numbered = assign_accident_id(rows, block_rows=block_rows).filter(F.col("accident_id") > 0)
    first = F.col("party_seq") == 1
    place = F.coalesce(F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("category")), F.lit(0)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1), place)

    def of_first(column):
        return F.max(F.when(first, column))

    accidents = numbered.groupBy("accident_id").agg(
        of_first(place).alias("first"),
        F.coalesce(F.bit_or(F.when(first, 0).otherwise(bit)), F.lit(0)).alias("others"),
        of_first(F.col("is_fatal")).alias("is_fatal"),
        of_first(F.col("injuries")).alias("injuries"),
        of_first(F.col("cause_code_individual")).alias("cause_code"),
    )
    if cause_code is not None:
        accidents = accidents.filter(F.col("cause_code") == cause_code)
    # -1 stands for the accident itself, whatever the others are; -2 for no others.
    places = F.sequence(F.lit(0), F.lit(len(CATEGORIES)))
    met = F.filter(places, lambda p: F.col("others").bitwiseAND(F.call_function("shiftleft", F.lit(1), p)) != 0)
    met = F.when(F.col("others") == 0, F.array(F.lit(-2))).otherwise(met)
    pairs = (
        accidents.withColumn("other", F.explode(F.concat(F.array(F.lit(-1)), met)))
        .groupBy("first", "other")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.sum("is_fatal").alias("fatal_accidents"),
            F.coalesce(F.sum("injuries"), F.lit(0)).alias("injuries"),
        )
        .withColumn("total", F.max(F.when(F.col("other") == -1, F.col("accidents"))).over(Window.partitionBy("first")))
        .filter("other <> -1")
    )
    names = F.array(*map(F.lit, CATEGORIES))
    return pairs.select(
        F.get(names, F.col("first") - 1).alias("first_category"),
        F.when(F.col("other") == -2, ALONE).otherwise(F.get(names, F.col("other") - 1)).alias("other_category"),
        "accidents",
        "fatal_accidents",
        "injuries",
        pct_half_up("accidents", "total").alias("pct"),
    )
