"""Inputs shared by the jobs: landed tables and the standard derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmarts import CITY_LATITUDE, CITY_LONGITUDE, CITY_TZ
from flowmarts.operators import periods as P
from flowmarts.operators import readings as R
from flowmarts.operators import weather as W
from flowmarts.sources.readers import read_table


#: Session setting: redistribute the readings scan over so many partitions. Unset by default;
#: useful for a table in a single small file, which Spark would read with one task.
SCAN_PARTITIONS = "spark.flowmarts.scanPartitions"


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "road_readings")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    # hashed on the flow, which every readings job reads anyway, so no column is added to the scan
    return readings.repartition(int(partitions), "q") if partitions else readings


def clean(spark: SparkSession, tables_dir: str, tz: str = CITY_TZ, lineage: bool = False) -> DataFrame:
    """Silver readings (non-null flow, repeats kept)."""
    return R.clean_readings(bronze(spark, tables_dir), tz, lineage=lineage)


def deduped(spark: SparkSession, tables_dir: str, tz: str = CITY_TZ, location: bool = True,
            columns: list[str] | None = None) -> DataFrame:
    """One reading per (sensor, instant), latest landed version. Jobs that need no ``location`` save
    a quarter of what is shuffled by leaving it out, and those that name their few ``columns`` save more."""
    columns = columns or [c for c in R.DEDUPED_COLUMNS if location or c != "location"]
    return R.dedupe_readings(clean(spark, tables_dir, tz, lineage=True), columns)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holiday_calendar")


def periods(spark: SparkSession, tables_dir: str, zone: str = "Zone C", tz: str = CITY_TZ) -> DataFrame:
    return P.zone_periods(calendar(spark, tables_dir), zone, tz)


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_forecasts")


def hourly(spark: SparkSession, tables_dir: str, tz: str = CITY_TZ) -> DataFrame:
    return W.weather_hourly(forecasts(spark, tables_dir), tz)


def latest_hours(spark: SparkSession, tables_dir: str, tz: str = CITY_TZ) -> DataFrame:
    return W.latest_forecast_per_hour(hourly(spark, tables_dir, tz))


def city_hours(spark: SparkSession, tables_dir: str, tz: str = CITY_TZ,
               lat: float = CITY_LATITUDE, lon: float = CITY_LONGITUDE) -> DataFrame:
    """One weather value set per hour at the city point, from the whole forecast history.
    The point filter runs before unnesting so other points are never exploded."""
    return W.latest_forecast_per_hour(W.weather_hourly(W.at_point(forecasts(spark, tables_dir), lat, lon), tz))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_responses")
