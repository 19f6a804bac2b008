"""The ten standard reports and the headline summary.

Each report is a scan of a fact table and a small aggregate; shares and
cumulative shares are then computed over the aggregated rows.  Shares are
rounded half up in integer arithmetic (see ``functions.numeric``).  Ties in any
ranking are broken by the group key, ascending, and the same order is used for
running sums and for the output, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.functions.numeric import Z_975, pct_half_up, ratio_half_up
from crashlens.operators.common import running_share, small_dimension, with_total


def monthly_stats(accidents: DataFrame) -> DataFrame:
    """Accidents, 24-hour deaths and injuries per month (years pooled)."""
    agg = accidents.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("deaths_24h"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce(F.sum("injuries"), F.lit(0)).cast("long").alias("injuries"),
    )
    return (
        agg.withColumn("casualties", F.col("deaths") + F.col("injuries"))
        .withColumn("casualties_per_accident", ratio_half_up("casualties", "n"))
        .select("month", "n", "deaths", "injuries", "casualties", "casualties_per_accident")
        .orderBy(F.col("month").asc_nulls_first())
    )


def weather_monthly(accidents: DataFrame) -> DataFrame:
    """Rainy accidents and their share per month."""
    agg = accidents.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_rain").cast("long").alias("rain_n")
    )
    return agg.select("month", "n", "rain_n", pct_half_up("rain_n", "n").alias("rain_pct")).orderBy(
        F.col("month").asc_nulls_first()
    )


def gender_stats(parties: DataFrame) -> DataFrame:
    """Parties per gender code; the denominator counts NULL genders too."""
    agg = with_total(parties.groupBy("gender_code").agg(F.count(F.lit(1)).alias("n")))
    return (
        agg.filter(F.col("gender_code").isNotNull())
        .select(
            "gender_code",
            C.gender_label("gender_code").alias("label"),
            "n",
            pct_half_up("n", "_total").alias("pct"),
        )
        .orderBy(F.desc("n"), "gender_code")
    )


def age_stats(parties: DataFrame) -> DataFrame:
    """Parties per age band, in band order; NULL ages count in the denominator."""
    agg = with_total(
        parties.groupBy(C.age_band("age").alias("age_group")).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        agg.filter(F.col("age_group").isNotNull())
        .select("age_group", "n", pct_half_up("n", "_total").alias("pct"))
        .orderBy(C.age_band_order("age_group"))
    )


def accident_summary(accidents: DataFrame) -> DataFrame:
    """One row of totals; every value is 0 on empty input."""

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return accidents.agg(
        F.count(F.lit(1)).alias("total_accidents"),
        F.count_if(F.col("severity") == "A1").alias("a1_accidents"),
        F.count_if(F.col("severity") == "A2").alias("a2_accidents"),
        total("deaths_24h").alias("deaths_24h"),
        total("deaths_2_30d").alias("deaths_2_30d"),
        total("injuries").alias("injuries"),
    )


def hourly_stats(accidents: DataFrame) -> DataFrame:
    """Accidents per hour present, with share; NULL hour is a group, first."""
    agg = with_total(accidents.groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    return agg.select("hour", "n", pct_half_up("n", "_total").alias("pct")).orderBy(
        F.col("hour").asc_nulls_first()
    )


def time_period_stats(accidents: DataFrame) -> DataFrame:
    """Accidents per time period, largest first."""
    agg = with_total(accidents.groupBy("time_period").agg(F.count(F.lit(1)).alias("n")))
    return agg.select("time_period", "n", pct_half_up("n", "_total").alias("pct")).orderBy(
        F.desc("n"), F.col("time_period").asc_nulls_first()
    )


def vehicle_stats(parties: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """Parties per exact vehicle code, share of parties that have a code.

    Counted first, then labelled: the join touches one row per code.
    """
    agg = with_total(
        parties.filter(F.col("vehicle_code").isNotNull())
        .groupBy("vehicle_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labels = small_dimension(vehicle_codes.select(F.col("code").alias("vehicle_code"), "label"))
    return (
        agg.join(labels, "vehicle_code", "left")
        .select("vehicle_code", "label", "n", pct_half_up("n", "_total").alias("pct"))
        .orderBy(F.desc("n"), "vehicle_code")
    )


def district_stats(accidents: DataFrame) -> DataFrame:
    """Pareto table of districts (exact text; NULL is a group, first on ties)."""
    agg = with_total(
        accidents.groupBy("district").agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("deaths_24h"), F.lit(0)).cast("long").alias("deaths"),
            F.coalesce(F.sum("injuries"), F.lit(0)).cast("long").alias("injuries"),
        )
    )
    order = [F.desc("n"), F.col("district").asc_nulls_first()]
    return agg.select(
        "district",
        "n",
        "deaths",
        "injuries",
        pct_half_up("n", "_total").alias("pct"),
        running_share(order, "n", "_total").alias("cum_pct"),
    ).orderBy(*order)


def top_first_party_causes(accidents: DataFrame, k: int) -> DataFrame:
    """The k non-NULL cause codes with most accidents (ties: smaller code).

    Returns cause_code, n and the accident total (NULL causes included).
    """
    agg = with_total(accidents.groupBy("cause_code").agg(F.count(F.lit(1)).alias("n")))
    return agg.filter(F.col("cause_code").isNotNull()).orderBy(F.desc("n"), "cause_code").limit(k)


def cause_stats(accidents: DataFrame, cause_codes: DataFrame, k: int = 15) -> DataFrame:
    """Pareto of the top k first-party causes over all accidents."""
    top = top_first_party_causes(accidents, k)
    labels = small_dimension(cause_codes.select(F.col("code").alias("cause_code"), "label"))
    order = [F.desc("n"), F.col("cause_code").asc()]
    return (
        top.join(labels, "cause_code", "left")
        .select(
            "cause_code",
            "label",
            "n",
            pct_half_up("n", "_total").alias("pct"),
            running_share(order, "n", "_total").alias("cum_pct"),
        )
        .orderBy(*order)
    )


def cause_vehicle_cross(
    accidents: DataFrame,
    parties: DataFrame,
    cause_codes: DataFrame,
    vehicle_codes: DataFrame,
    k: int = 5,
    m: int = 5,
) -> DataFrame:
    """For the top k first-party causes, the m vehicle codes most involved.

    The top causes (k rows) are broadcast into the party scan, so only parties
    with one of those causes are aggregated; the per-cause denominator (NULL
    vehicles included) comes from the same aggregate.
    """
    top = top_first_party_causes(accidents, k).select(
        F.col("cause_code"), F.col("n").alias("cause_n")
    )
    per_vehicle = (
        parties.join(
            F.broadcast(top.withColumnRenamed("cause_code", "cause_code_individual")),
            "cause_code_individual",
        )
        .groupBy("cause_code_individual", "cause_n", "vehicle_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed("cause_code_individual", "cause_code")
    )
    per_vehicle = per_vehicle.withColumn("_cause_total", F.sum("n").over(Window.partitionBy("cause_code")))
    rank_order = Window.partitionBy("cause_code").orderBy(F.desc("n"), "vehicle_code")
    ranked = (
        per_vehicle.filter(F.col("vehicle_code").isNotNull())
        .withColumn("rank", F.row_number().over(rank_order))
        .filter(F.col("rank") <= m)
    )
    cause_labels = small_dimension(cause_codes.select(F.col("code").alias("cause_code"), F.col("label").alias("cause_label")))
    vehicle_labels = small_dimension(
        vehicle_codes.select(F.col("code").alias("vehicle_code"), F.col("label").alias("vehicle_label"))
    )
    return (
        ranked.join(cause_labels, "cause_code", "left")
        .join(vehicle_labels, "vehicle_code", "left")
        .orderBy(F.desc("cause_n"), "cause_code", "rank")
        .select(
            "cause_code",
            "cause_label",
            F.col("rank").cast("int").alias("rank"),
            "vehicle_code",
            "vehicle_label",
            "n",
            pct_half_up("n", "_cause_total").alias("pct"),
        )
    )


def peak_rain_month(weather: DataFrame) -> DataFrame:
    """The month with the most rainy accidents (a count); the earliest wins ties."""
    return weather.orderBy(F.desc("rain_n"), F.col("month").asc_nulls_first()).limit(1).select(
        "month", "rain_n", "rain_pct"
    )


def monthly_rain_chart(weather: DataFrame) -> DataFrame:
    """Every weather_monthly row, with ``is_peak`` marking the peak rainy month."""
    peak = weather.orderBy(F.desc("rain_n"), F.col("month").asc_nulls_first()).limit(1).select(
        F.col("month").alias("_peak_month"), F.lit(1).alias("_peak")
    )
    return (
        weather.join(F.broadcast(peak), F.col("month").eqNullSafe(F.col("_peak_month")), "left")
        .withColumn("is_peak", F.coalesce(F.col("_peak"), F.lit(0)))
        .select("month", "n", "rain_n", "rain_pct", "is_peak")
        .orderBy(F.col("month").asc_nulls_first())
    )


def party_count_distribution(parties: DataFrame) -> DataFrame:
    """Accidents by number of parties, with share of all accidents (pile-ups show here).

    Parties before the feed's first accident (id 0) belong to no accident.  Rows
    of an accident are consecutive in the feed, so the per-accident count is
    mostly combined map-side before the shuffle.
    """
    per_accident = (
        parties.filter(F.col("accident_id") > 0).groupBy("accident_id").agg(F.count(F.lit(1)).alias("parties"))
    )
    agg = with_total(per_accident.groupBy(F.col("parties").cast("int").alias("parties")).agg(F.count(F.lit(1)).alias("n")))
    return agg.select("parties", "n", pct_half_up("n", "_total").alias("pct")).orderBy("parties")


def accidents_by_day(accidents: DataFrame, days: int = 7) -> DataFrame:
    """Accidents per district and calendar date, with a trailing moving average.

    ``avg_n`` is the mean daily count over the ``days`` calendar days ending on
    that date, days without accidents counting as zero, rounded half up to two
    decimals.  The frame is a RANGE over day numbers, so no date spine is needed;
    the window is partitioned by district over daily rows (one per district and
    day).  Accidents without a date are left out; a NULL district is a group.
    """
    daily = (
        accidents.filter(F.col("date").isNotNull())
        .groupBy("district", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_day", F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")))
    )
    trailing = Window.partitionBy("district").orderBy("_day").rangeBetween(-(days - 1), 0)
    window_n = F.sum("n").over(trailing)
    return daily.select(
        "district",
        "date",
        "n",
        window_n.cast("long").alias("window_n"),
        ratio_half_up(window_n, F.lit(days)).alias("avg_n"),
    ).orderBy(F.col("district").asc_nulls_first(), "date")


def cause_severity(accidents: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """Each cause's share of fatal accidents with its Wilson interval, against that of all accidents."""
    groups = accidents.groupBy("cause_code").agg(F.count(F.lit(1)).alias("n"), F.sum("is_fatal").cast("long").alias("fatal"))
    groups = groups.withColumn("overall", F.sum("fatal").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy()))
    n, p, z2 = F.col("n"), F.col("fatal") / F.col("n"), Z_975**2
    reach = F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) * Z_975
    low, high = ((p + z2 / (2 * n) + side) / (1 + z2 / n) for side in (-reach, reach))
    labels = small_dimension(cause_codes.select(F.col("code").alias("cause_code"), "label"))
    return (
        groups.filter("cause_code is not null")
        .withColumns({"low": low, "high": high})
        .join(labels, "cause_code", "left")
        .select(
            "cause_code",
            "label",
            "n",
            "fatal",
            pct_half_up("fatal", "n").alias("fatal_pct"),
            F.round(F.col("low") * 100, 2).alias("ci_low"),
            F.round(F.col("high") * 100, 2).alias("ci_high"),
            F.when(F.col("low") > F.col("overall"), "higher").when(F.col("high") < F.col("overall"), "lower").otherwise("unclear").alias("compared"),
        )
    )


INJURIES = (("died_24h", 1), ("died_2_30d", 2), ("injured", 3), ("unhurt", 4))


def casualties_by_road_user(parties: DataFrame) -> DataFrame:
    """Parties by vehicle category, age band and their own injury; ``killed_pct`` is of those killed or injured."""
    by_injury = [F.count_if(F.col("injury_code") == code).alias(name) for name, code in INJURIES]
    groups = parties.groupBy("vehicle_category", C.age_band("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("parties"), *by_injury
    )
    known = sum(F.col(name) for name, _ in INJURIES)
    killed = F.col("died_24h") + F.col("died_2_30d")
    return groups.withColumn("unknown", F.col("parties") - known).withColumn(
        "killed_pct", pct_half_up(killed, killed + F.col("injured"))
    )
