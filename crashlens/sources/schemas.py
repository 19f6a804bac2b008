"""Declared schemas of the raw feed and of the star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw party feed: source position, then the 25 columns the analytics use.
# The nine code and measure columns typed double hold whole numbers or NULL, as a
# spreadsheet export with empty cells delivers them.
FEED_COLUMNS = [
    ("feed_file", T.StringType()),
    ("row_no", T.LongType()),
    ("roc_year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("hour", T.IntegerType()),
    ("minute", T.IntegerType()),
    ("severity_code", T.IntegerType()),
    ("district", T.StringType()),
    ("location", T.StringType()),
    ("deaths_24h", T.IntegerType()),
    ("deaths_2_30d", T.IntegerType()),
    ("injuries", T.IntegerType()),
    ("weather_code", T.IntegerType()),
    ("speed_limit", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("party_seq", T.IntegerType()),
    ("vehicle_code", T.StringType()),
    ("gender_code", T.DoubleType()),
    ("age", T.DoubleType()),
    ("injury_code", T.DoubleType()),
    ("cause_code_individual", T.DoubleType()),
    ("cause_code_main", T.DoubleType()),
    ("drinking_code", T.DoubleType()),
    ("license_code", T.DoubleType()),
    ("hit_and_run_code", T.DoubleType()),
]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])
POSITION_COLUMNS = ("feed_file", "row_no")
DATA_COLUMNS = [n for n, _ in FEED_COLUMNS if n not in POSITION_COLUMNS]

# Header names of the police CSV export for each data column.
CSV_HEADERS = {
    "roc_year": "發生年度",
    "month": "發生月",
    "day": "發生日",
    "hour": "發生時-Hours",
    "minute": "發生分",
    "severity_code": "處理別-編號",
    "district": "區序",
    "location": "肇事地點",
    "deaths_24h": "死亡人數",
    "deaths_2_30d": "2-30日死亡人數",
    "injuries": "受傷人數",
    "weather_code": "天候",
    "speed_limit": "速限-速度限制",
    "lon": "座標-X",
    "lat": "座標-Y",
    "party_seq": "當事人序號",
    "vehicle_code": "車種",
    "gender_code": "性別",
    "age": "年齡",
    "injury_code": "受傷程度",
    "cause_code_individual": "肇因碼-個別",
    "cause_code_main": "肇因碼-主要",
    "drinking_code": "飲酒情形",
    "license_code": "駕駛資格情形",
    "hit_and_run_code": "個人肇逃否",
}

ACCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("deaths_24h", T.IntegerType()),
        T.StructField("deaths_2_30d", T.IntegerType()),
        T.StructField("injuries", T.IntegerType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("is_rain", T.IntegerType()),
        T.StructField("speed_limit", T.IntegerType()),
        T.StructField("cause_code", T.IntegerType()),
        T.StructField("first_vehicle_code", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("is_fatal", T.IntegerType()),
    ]
)
ACCIDENT_COLUMNS = [f.name for f in ACCIDENTS_SCHEMA.fields]

PARTIES_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.LongType()),
        T.StructField("party_seq", T.IntegerType()),
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("vehicle_category", T.StringType()),
        T.StructField("gender_code", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("injury_code", T.IntegerType()),
        T.StructField("cause_code_individual", T.IntegerType()),
        T.StructField("cause_code_main", T.IntegerType()),
        T.StructField("drinking_code", T.IntegerType()),
        T.StructField("license_code", T.IntegerType()),
        T.StructField("hit_and_run_code", T.IntegerType()),
    ]
)
PARTY_COLUMNS = [f.name for f in PARTIES_SCHEMA.fields]

CAUSE_CODES_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType()), T.StructField("label", T.StringType())]
)
VEHICLE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
