"""Row-level derivations as native Spark expressions (no Python UDFs).

Every function takes and returns ``Column`` objects so that Catalyst keeps them
inside whole-stage code generation.  Comparisons against NULL are written with
``when(...).otherwise(...)`` so that a missing value falls into the documented
default branch instead of propagating NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions import codes


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def gregorian_year(roc_year: str | Column = "roc_year") -> Column:
    """Minguo year to calendar year (112 -> 2023)."""
    return (_col(roc_year) + F.lit(codes.ROC_YEAR_OFFSET)).cast("int")


def calendar_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date from parts; NULL when a part is NULL.

    With ANSI mode on (the Spark 4 default) an impossible date such as
    February 30 fails the job instead of silently becoming NULL.
    """
    return F.make_date(_col(year), _col(month), _col(day))


def weekday_number(date: str | Column) -> Column:
    """0 = Monday ... 6 = Sunday; NULL for a NULL date."""
    return F.weekday(_col(date))


def weekend_flag(weekday: str | Column) -> Column:
    """1 for Saturday and Sunday, else 0 (also for a NULL weekday)."""
    return F.when(_col(weekday) >= 5, 1).otherwise(0)


def weekday_name(weekday: str | Column) -> Column:
    """Monday ... Sunday by weekday number; NULL otherwise."""
    names = {i: n for i, n in enumerate(codes.WEEKDAY_NAMES)}
    return F.try_element_at(_literal_map(names), _col(weekday))


def gender_label(gender_code: str | Column) -> Column:
    return F.try_element_at(_literal_map(codes.GENDER_LABELS), _col(gender_code))


def time_period(hour: str | Column) -> Column:
    """Four six-hour bands; NULL or out-of-range hours are night."""
    h = _col(hour)
    return (
        F.when(h.between(0, 5), codes.EARLY_MORNING)
        .when(h.between(6, 11), codes.MORNING)
        .when(h.between(12, 17), codes.AFTERNOON)
        .otherwise(codes.NIGHT)
    )


def vehicle_category(vehicle_code: str | Column) -> Column:
    """Category by the first two characters, case and spaces significant.

    NULL when the code is NULL or shorter than two characters; an unknown
    prefix is 'other vehicle'.
    """
    c = _col(vehicle_code)
    by_prefix = F.try_element_at(_literal_map(codes.VEHICLE_CATEGORY_BY_PREFIX), F.substring(c, 1, 2))
    return F.when(F.length(c) >= 2, F.coalesce(by_prefix, F.lit(codes.OTHER_VEHICLE)))


def vehicle_group(category: str | Column) -> Column:
    """Six model groups from the twelve categories; NULL stays NULL."""
    return F.try_element_at(_literal_map(codes.VEHICLE_GROUP_BY_CATEGORY), _col(category))


def rain_flag(weather_code: str | Column) -> Column:
    """1 when the weather is rain, else 0 (a NULL weather code is not rain)."""
    return F.when(_col(weather_code) == codes.RAIN_WEATHER_CODE, 1).otherwise(0)


def severity_class(severity_code: str | Column) -> Column:
    """'A1' for code 1, 'A2' for code 2, NULL otherwise."""
    return F.try_element_at(_literal_map(codes.SEVERITY_CLASSES), _col(severity_code))


def fatal_flag(deaths_24h: str | Column, deaths_2_30d: str | Column) -> Column:
    """1 when anyone died within 30 days; 0 when either count is missing."""
    return F.when((_col(deaths_24h) + _col(deaths_2_30d)) > 0, 1).otherwise(0)


def whole_int(c: str | Column, name: str | None = None) -> Column:
    """Spreadsheet double -> nullable int with the same whole value.

    A true fraction fails the job rather than being truncated or rounded.
    """
    x = _col(c).cast("double")
    label = name or (c if isinstance(c, str) else "value")
    return F.when(x.isNull(), F.lit(None).cast("int")).when(
        x != F.floor(x),
        F.raise_error(F.concat(F.lit(f"{label} is not a whole number: "), x.cast("string"))),
    ).otherwise(x.cast("int"))


def valid_age(age: str | Column) -> Column:
    """Negative ages (the -1 sentinel) become NULL; 0 stays."""
    a = _col(age)
    return F.when(a >= 0, a)


def valid_speed_limit(speed_limit: str | Column) -> Column:
    """Limits above 110 km/h are recording errors and become NULL."""
    s = _col(speed_limit)
    return F.when(s <= codes.MAX_SPEED_LIMIT, s)


def age_band(age: str | Column) -> Column:
    """Demographic band of a non-NULL age; NULL for a NULL age."""
    a = _col(age)
    b = codes.AGE_BANDS
    return (
        F.when(a < 18, b[0])
        .when(a <= 30, b[1])
        .when(a <= 45, b[2])
        .when(a <= 60, b[3])
        .when(a > 60, b[4])
    )


def age_band_order(age_group: str | Column) -> Column:
    return F.try_element_at(_literal_map({n: i for i, n in enumerate(codes.AGE_BANDS)}), _col(age_group))
