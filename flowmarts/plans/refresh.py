"""The batch refresh: bronze -> silver -> four gold marts -> catalog tables.

Gold marts and their serving-table names:

    debit_horaire   -> gold_debit_horaire    hourly profile
    top_troncons    -> gold_top_troncons     segment ranking
    trafic_vacances -> gold_trafic_vacances  flow by holiday flag
    trafic_meteo    -> gold_trafic_meteo     flow by weather
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts import CITY_LATITUDE, CITY_LONGITUDE, CITY_TZ
from flowmarts.operators import marts as M
from flowmarts.operators import periods as P
from flowmarts.operators import weather as W
from flowmarts.operators.readings import clean_readings
from flowmarts.plans import inputs
from flowmarts.session import work_dir
from flowmarts.sources.readers import read_calendar_json, read_silver
from flowmarts.sources.sinks import overwrite_parquet, publish_tables, replace_json_snapshot, write_named_mart

MART_TABLES = {
    "debit_horaire": "gold_debit_horaire",
    "top_troncons": "gold_top_troncons",
    "trafic_vacances": "gold_trafic_vacances",
    "trafic_meteo": "gold_trafic_meteo",
}
DEFAULT_DATABASE = "trafic_routier"


def bronze_to_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, tz: str = CITY_TZ) -> int:
    """Type and clean every landed record into silver (overwrite). Returns rows saved,
    counted during the write."""
    return overwrite_parquet(clean_readings(bronze, tz), silver_path)


def build_marts(silver: DataFrame, calendar_zone: DataFrame, snapshot: DataFrame,
                tz: str = CITY_TZ) -> dict[str, DataFrame]:
    """The four gold marts from silver, the zone calendar and the weather snapshot. Silver is read
    twice, for the sums that the marts have in common."""
    by_hour, by_instant = M.segment_hour_totals(silver).checkpoint(), P.instant_totals(silver).checkpoint()
    return marts_from_totals(by_hour, by_instant, calendar_zone, snapshot, tz)


def marts_from_totals(by_hour: DataFrame, by_instant: DataFrame, calendar_zone: DataFrame, snapshot: DataFrame,
                      tz: str = CITY_TZ) -> dict[str, DataFrame]:
    """The four gold marts from the readings' sums per segment and hour, and per instant."""
    return {
        "debit_horaire": M.profile_from_totals(by_hour),
        "top_troncons": M.ranking_from_totals(by_hour),
        "trafic_vacances": P.flow_by_holiday_totals(by_instant, P.project_periods(calendar_zone, tz)),
        "trafic_meteo": W.flow_by_weather_totals(W.hours_of_instants(by_instant), W.snapshot_hours(snapshot, tz)),
    }


def silver_to_gold(spark: SparkSession, silver: DataFrame, calendar_zone: DataFrame, snapshot: DataFrame,
                   gold_root: str, tz: str = CITY_TZ) -> DataFrame:
    """Rewrite the four marts under ``gold_root`` and report ``(mart, n_rows)``."""
    counts = [(name, write_named_mart(df, gold_root, name))
              for name, df in build_marts(silver, calendar_zone, snapshot, tz).items()]
    return spark.createDataFrame(counts, "mart string, n_rows bigint")


def landed_dimensions(spark: SparkSession, tables_dir: str, root: str, zone: str = "Zone C",
                      tz: str = CITY_TZ) -> tuple[DataFrame, DataFrame]:
    """Land the zone's calendar rows and the city weather snapshot under ``root`` and
    read them back, as the refresh consumes them."""
    cal_path, wx_path = f"{root}/calendar", f"{root}/weather"
    replace_json_snapshot(P.filter_zone(inputs.calendar(spark, tables_dir), zone), cal_path)
    snap = W.cut_days(W.latest_document(inputs.forecasts(spark, tables_dir), CITY_LATITUDE, CITY_LONGITUDE), 7)
    replace_json_snapshot(snap, wx_path)
    return read_calendar_json(spark, cal_path), spark.read.schema(snap.schema).json(wx_path)


def run_all_stages(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                   tz: str = CITY_TZ) -> DataFrame:
    """Whole refresh in one call: bronze -> silver -> four marts.

    Silver and the marts are first written to a new staging version and only then
    recorded as current (``_CURRENT`` holds the version), so a failed stage never leaves
    a silver newer than the marts it reported. A rerun on unchanged inputs writes
    identical data and counts. Returns ``(dataset, n_rows)``.
    """
    root = out_root or work_dir(spark, "refresh")
    cal, wx = landed_dimensions(spark, tables_dir, f"{root}/landed", "Zone C", tz)
    version = f"{root}/v-{uuid.uuid4().hex[:8]}"
    n_silver = bronze_to_silver(spark, inputs.bronze(spark, tables_dir), f"{version}/silver", tz)
    silver = read_silver(spark, f"{version}/silver")
    marts = silver_to_gold(spark, silver, cal, wx, f"{version}/gold", tz)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").text(
        f"{root}/_CURRENT")
    silver_row = spark.createDataFrame([("silver", n_silver)], "dataset string, n_rows bigint")
    return silver_row.unionByName(marts.withColumnRenamed("mart", "dataset"))


def publish_gold_tables(spark: SparkSession, marts: dict[str, DataFrame], database: str = DEFAULT_DATABASE,
                        location: str | None = None) -> DataFrame:
    """Save each mart as ``database.gold_<mart>`` (replacing it) and report the rows."""
    written = publish_tables(spark, marts, database, "gold_", location)
    return spark.createDataFrame(written, "table_name string, n_rows bigint")


def silver_partitioned_by_day(silver: DataFrame, path: str, tz: str = CITY_TZ, days: list | None = None) -> int:
    """Write silver partitioned by local date (null time in its own partition). With
    ``days``, only those days' partitions are replaced; the others stay."""
    from flowmarts.functions.temporal import local_date
    df = silver.withColumn("day", local_date("ts", tz))
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return overwrite_parquet(df, path, partition_by=["day"], dynamic=True, cluster_by=["sensor_id", "ts"])


def quarantine(spark: SparkSession, bronze: DataFrame, root: str, tz: str = CITY_TZ) -> DataFrame:
    """Validate every record once and save the result, then route from the saved table:
    valid rows cleaned as silver, invalid rows with reasons to quarantine. Returns rows
    per failed check."""
    from flowmarts.operators.quality import reason_counts, validate_readings
    from flowmarts.operators.readings import typed_readings
    overwrite_parquet(validate_readings(bronze, tz), f"{root}/validated")
    validated = spark.read.parquet(f"{root}/validated")
    overwrite_parquet(typed_readings(validated.where("is_valid"), tz), f"{root}/silver")
    overwrite_parquet(validated.where(~F.col("is_valid")), f"{root}/quarantine")
    return reason_counts(validated)
