"""Declared schemas of the landed feeds. Nothing is inferred: an all-null field, an empty
batch or a pretty-printed file would otherwise change the inferred types."""

from pyspark.sql import types as T

GEO_POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# One traffic record as the service returns it.
RECORD_FIELDS = [
    T.StructField("iu_ac", T.StringType()),
    T.StructField("libelle", T.StringType()),
    T.StructField("t_1h", T.StringType()),
    T.StructField("q", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("etat_trafic", T.StringType()),
    T.StructField("etat_barre", T.StringType()),
    T.StructField("geo_point_2d", GEO_POINT),
]
RECORD = T.StructType(RECORD_FIELDS)

# Bronze readings: one row per record per landed batch.
BRONZE_READINGS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    *RECORD_FIELDS,
])

# Raw day-fetch responses of the traffic service.
TRAFFIC_RESPONSES = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_day", T.StringType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("results", T.ArrayType(RECORD)),
    T.StructField("error_code", T.StringType()),
    T.StructField("message", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("population", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("zones", T.StringType()),
    T.StructField("annee_scolaire", T.StringType()),
])

HOURLY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    T.StructField("windspeed_10m", T.ArrayType(T.DoubleType())),
])

HOURLY_UNITS = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m", T.StringType()),
    T.StructField("precipitation", T.StringType()),
    T.StructField("windspeed_10m", T.StringType()),
])

WEATHER_FORECASTS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("hourly_units", HOURLY_UNITS),
    T.StructField("hourly", HOURLY),
])

# Silver readings: the typed, flow-filtered fact table.
SILVER_READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("flow", T.DoubleType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("location", GEO_POINT),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
])

SILVER_COLUMNS = [f.name for f in SILVER_READINGS.fields]
