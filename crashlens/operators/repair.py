"""Accident records that disagree with their parties, or lack a usable district or place on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators.accident_ids import DEFAULT_BLOCK_ROWS, assign_accident_id

#: Reported total, the count of its parties, and the injury code they have.
TOTALS = (("deaths_24h", "party_deaths_24h", 1), ("deaths_2_30d", "party_deaths_2_30d", 2), ("injuries", "party_injuries", 3))
KNOWN_INJURIES = (1, 2, 3, 4)


def reconcile_casualties(feed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Accidents with a reported total that differs from the count of their parties' own injuries.

    Totals and counts come from one pass over the numbered parties; a missing total differs
    from every count.
    """
    rows = feed.select("feed_file", "row_no", "party_seq", C.whole_int("injury_code").alias("injury"), *[t for t, _, _ in TOTALS])
    numbered = assign_accident_id(rows, block_rows=block_rows).filter("accident_id > 0")
    columns = []
    for total, counted, code in TOTALS:
        columns += [
            F.max(F.when(F.col("party_seq") == 1, F.col(total))).alias(total),
            F.count_if(F.col("injury") == code).alias(counted),
        ]
    known = F.coalesce(F.col("injury").isin(*KNOWN_INJURIES), F.lit(False))
    compared = numbered.groupBy("accident_id").agg(*columns, F.count_if(~known).alias("unknown_parties"))
    agree = [F.col(total).eqNullSafe(F.col(counted)) for total, counted, _ in TOTALS]
    return compared.filter(~(agree[0] & agree[1] & agree[2]))


SPACES = " 　"  # also the full-width one


def _stripped(column: str) -> Column:
    """Text without spaces at its ends, NULL if nothing is left."""
    return F.nullif(F.trim(F.col(column), F.lit(SPACES)), F.lit(""))


def repaired_district(column: str = "district") -> Column:
    """The district with a two-digit number."""
    text = _stripped(column)
    return F.when(text.rlike("^[0-9](?![0-9])"), F.concat(F.lit("0"), text)).otherwise(text)


def repair_accidents(
    accidents: DataFrame, lon: tuple[float, float] = (121, 122), lat: tuple[float, float] = (24, 26)
) -> DataFrame:
    """``accidents`` with repaired district, lon and lat, and ``coord_source``, where the coordinates come from.

    Plausible coordinates lie within ``lon`` and ``lat``, and swapped ones are put right.  An
    accident without either takes the median of those at the same place.  Only such accidents
    are joined with the medians, so a busy place costs them alone.
    """

    def plausible(x: str, y: str) -> Column:
        return F.coalesce(F.col(x).between(*lon) & F.col(y).between(*lat), F.lit(False))

    source = F.when(plausible("lon", "lat"), "given").when(plausible("lat", "lon"), "swapped")
    swapped = F.col("coord_source") == "swapped"
    known = accidents.withColumns(
        {"district": repaired_district(), "coord_source": source, "_place": _stripped("location")}
    )
    located = known.filter("coord_source is not null").withColumns(
        {"lon": F.when(swapped, F.col("lat")).otherwise(F.col("lon")), "lat": F.when(swapped, F.col("lon")).otherwise(F.col("lat"))}
    )
    medians = (
        located.filter("district is not null and _place is not null")
        .groupBy("district", "_place")
        .agg(F.median("lon").alias("_lon"), F.median("lat").alias("_lat"))
    )
    lost = known.filter("coord_source is null").join(medians, ["district", "_place"], "left")
    lost = lost.withColumns(
        {"lon": F.col("_lon"), "lat": F.col("_lat"), "coord_source": F.when(F.col("_lon").isNull(), "none").otherwise("same place")}
    )
    columns = [*accidents.columns, "coord_source"]
    return located.select(*columns).unionByName(lost.select(*columns))
