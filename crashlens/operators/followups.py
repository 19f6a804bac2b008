"""Accidents that closely follow an earlier one nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
EVENT = ("minute_no", "lon", "lat")


def great_circle_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance in metres on a sphere; exactly 0 for equal coordinates."""
    across = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    along = F.sin(F.radians(lon_b - lon_a) / 2) ** 2 * F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return F.asin(F.least(F.sqrt(across + along), F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def _cells(size: float) -> dict[str, Column]:
    """Position in space, so that neither poles nor the date line need care, in cells of ``size`` metres."""
    lon, lat = F.radians("lon"), F.radians("lat")
    scale = F.lit(EARTH_RADIUS_M / size)
    return {"x": F.cos(lat) * F.cos(lon) * scale, "y": F.cos(lat) * F.sin(lon) * scale, "z": F.sin(lat) * scale}


def secondary_accidents(accidents: DataFrame, minutes: int = 60, metres: float = 500.0) -> DataFrame:
    """Accidents that happened up to ``minutes`` after and ``metres`` from others, and the latest of these.

    Accidents of one minute and place count as one event.  Cells are twice as large as the
    reach in space and time: an event is copied to the few cells that it reaches and meets
    later events only there, each pair once.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long")
    usable = (
        F.col("date").isNotNull()
        & F.col("hour").between(0, 23)
        & F.col("minute").between(0, 59)
        & F.col("lon").between(-180, 180)
        & F.col("lat").between(-90, 90)
        & ((F.col("lon") != 0) | (F.col("lat") != 0))
    )
    placed = accidents.filter(usable).select(
        "accident_id", (day * 1440 + F.col("hour") * 60 + F.col("minute")).alias("minute_no"), "lon", "lat"
    )
    events = placed.groupBy(*EVENT).agg(F.count(F.lit(1)).alias("n"), F.min("accident_id").alias("first_id"))

    cells = _cells(2 * metres)
    keys = [F.floor(c).alias(f"c{name}") for name, c in cells.items()]
    later = events.select(*EVENT, *keys, F.floor(F.col("minute_no") / (2 * minutes)).alias("ct"))
    # A hair more than half a cell, against rounding; the exact distance decides.
    near = 0.5 + 1e-6
    earlier = events.select(*[F.col(c).alias(f"e_{c}") for c in EVENT], "n", "first_id", *[c.alias(k) for k, c in cells.items()])
    first, last = ((F.col("e_minute_no") + after) / (2 * minutes) for after in (1, minutes))
    earlier = earlier.withColumn("ct", F.explode(F.sequence(F.floor(first), F.floor(last))))
    for name in cells:
        reach = F.sequence(F.floor(F.col(name) - near), F.floor(F.col(name) + near))
        earlier = earlier.withColumn(f"c{name}", F.explode(reach)).drop(name)

    after = F.col("minute_no") - F.col("e_minute_no")
    distance = great_circle_m(F.col("e_lon"), F.col("e_lat"), F.col("lon"), F.col("lat"))
    followed = (
        later.join(earlier, ["cx", "cy", "cz", "ct"])
        .withColumns({"minutes_after": after, "distance_m": distance})
        .filter(F.col("minutes_after").between(1, minutes) & (F.col("distance_m") <= metres))
        .groupBy(*EVENT)
        .agg(F.sum("n").alias("earlier"), F.min(F.struct("minutes_after", "distance_m", "first_id")).alias("latest"))
    )
    return placed.join(followed, list(EVENT)).select(
        "accident_id",
        "earlier",
        F.col("latest.first_id").alias("primary_id"),
        "latest.minutes_after",
        "latest.distance_m",
    )
