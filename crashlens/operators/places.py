"""Where accidents cluster: hot spots on the map and junctions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import Z_975
from crashlens.operators.explore import density_grid


class Area(NamedTuple):
    """Grid cells of a study area, both ends included."""

    x_from: int = 12140
    x_to: int = 12169
    y_from: int = 2490
    y_to: int = 2519


def accident_hotspots(spark: SparkSession, selection: DataFrame, cell_deg: float = 0.01, area: Area = Area()) -> DataFrame:
    """The Getis-Ord Gi* score of every cell of ``area``: does its neighbourhood hold more accidents than chance gives?

    Accidents are counted per cell first.  Each occupied cell then adds its count to the up
    to nine cells around it, so the work follows the cells, not pairs of accidents.
    """
    wide, high = area.x_to - area.x_from + 1, area.y_to - area.y_from + 1
    cells = wide * high
    inside = F.col("cell_x").between(area.x_from, area.x_to) & F.col("cell_y").between(area.y_from, area.y_to)
    counts = density_grid(selection, cell_deg).filter(inside)
    around = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    blocks = (
        counts.select("cell_x", "cell_y", "n", F.explode(around).alias("step"))
        .groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"))
        .agg(
            F.sum("n").alias("in_block"),
            F.sum(F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("n"))).alias("n"),
        )
    )
    sums = counts.agg(F.struct(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).alias("s")).scalar()
    grid = spark.range(cells).select(
        (F.col("id") % wide + area.x_from).alias("cell_x"), F.floor(F.col("id") / wide + area.y_from).alias("cell_y")
    )

    def reach(cell: str, low: int, top: int):
        return F.least(F.col(cell) + 1, F.lit(top)) - F.greatest(F.col(cell) - 1, F.lit(low)) + 1

    w = reach("cell_x", area.x_from, area.x_to) * reach("cell_y", area.y_from, area.y_to)
    total, squares = (F.coalesce(F.col("sums")[c], F.lit(0)) for c in ("n", "squares"))
    # N squared times the variance is a whole number, so equal counts have exactly none.
    spread = F.sqrt((squares * cells - total * total).cast("double")) / cells
    chance = spread * F.sqrt((w * cells - w * w) / F.lit(float(max(cells - 1, 1))))
    return (
        grid.join(blocks, ["cell_x", "cell_y"], "left")
        .withColumn("sums", sums)
        .withColumn("z", (F.coalesce("in_block", F.lit(0)) - w * total / cells) / F.nullif(chance, F.lit(0.0)))
        .select(
            "cell_x",
            "cell_y",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.round("z", 4).alias("z"),
            F.when(F.col("z") >= Z_975, "hot").when(F.col("z") <= -Z_975, "cold").otherwise("none").alias("hotspot"),
        )
    )


#: "A與B口": the junction of roads A and B.
JUNCTION = "^([^與]+)與([^與]+)口$"
CLOSING_REMARK = " *（[^（）]*）$"


#: A road, a house number in digits of either script, and perhaps "in front of".
ADDRESS = "^(.*[路街道段])([0-9零一二三四五六七八九]{1,6})號前?$"
NUMERALS = "零一二三四五六七八九"


def _place() -> Column:
    """The location without a closing remark in brackets."""
    return F.regexp_replace(F.trim("location"), CLOSING_REMARK, "")


def _casualties() -> list[Column]:
    """Deaths within 30 days and injuries of a group, 0 where nothing is reported."""
    total = [F.coalesce(F.sum(c), F.lit(0)) for c in ("deaths_24h", "deaths_2_30d", "injuries")]
    return [(total[0] + total[1]).alias("deaths"), total[2].alias("injuries")]


def worst_stretches(accidents: DataFrame, numbers: int = 100) -> DataFrame:
    """For each road the ``numbers`` consecutive house numbers with most accidents.

    Accidents are counted per house number before any window, so a busy road is as many rows
    as it has numbers with accidents.
    """
    place = _place()
    counted = (
        accidents.select(
            F.regexp_extract(place, ADDRESS, 1).alias("road"),
            F.regexp_extract(place, ADDRESS, 2).alias("written"),
            "deaths_24h",
            "deaths_2_30d",
            "injuries",
        )
        .filter("written <> ''")
        .groupBy("road", F.translate("written", NUMERALS, "0123456789").cast("int").alias("number"))
        .agg(F.count(F.lit(1)).alias("accidents"), *_casualties())
    )
    stretch = Window.partitionBy("road").orderBy("number").rangeBetween(0, numbers - 1)
    sums = [F.sum(c).over(stretch).alias(c) for c in ("accidents", "deaths", "injuries")]
    stretches = counted.select(
        "road",
        F.col("accidents").alias("here"),
        F.struct(sums[0], (-F.col("number")).alias("lowest"), F.max("number").over(stretch).alias("to_number"), *sums[1:]).alias("s"),
    )
    worst = stretches.groupBy("road").agg(F.max("s").alias("s"), F.sum("here").alias("road_accidents"))
    return worst.select(
        "road", (-F.col("s.lowest")).alias("from_number"), "s.to_number", "s.accidents", "s.deaths", "s.injuries", "road_accidents"
    )


def junction_ranking(accidents: DataFrame) -> DataFrame:
    """Accidents, deaths and injuries per junction, whichever road its place names first.

    Ranks come from the number of junctions per accident count, a small table, so junctions
    are never gathered in one task.
    """
    one, other = (F.regexp_extract(_place(), JUNCTION, i) for i in (1, 2))
    junctions = (
        accidents.select(one.alias("one"), other.alias("other"), "deaths_24h", "deaths_2_30d", "injuries")
        .filter("one <> ''")
        .groupBy(F.least("one", "other").alias("road_a"), F.greatest("one", "other").alias("road_b"))
        .agg(F.count(F.lit(1)).alias("accidents"), *_casualties())
    )
    worse = Window.orderBy(F.desc("accidents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = junctions.groupBy("accidents").agg(F.count(F.lit(1)).alias("junctions"))
    ranks = ranks.select("accidents", (F.coalesce(F.sum("junctions").over(worse), F.lit(0)) + 1).alias("rank"))
    return junctions.join(ranks, "accidents").select("road_a", "road_b", "accidents", "deaths", "injuries", "rank")
