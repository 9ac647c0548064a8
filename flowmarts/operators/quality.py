"""Data-quality reports over landed records and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import parse_instant
from flowmarts.operators.sequences import HOUR_US

BRONZE_COLUMNS = ["batch_id", "fetched_at", "iu_ac", "libelle", "t_1h", "q", "k", "etat_trafic", "etat_barre",
                  "geo_point_2d"]


def batch_quality_report(bronze: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Per landed batch: rows, null and negative flows, unparsable times, repeated rows
    (rows minus distinct rows, nulls equal) and the span of parsed reading times.

    The rows of a batch meet in one partition and are sorted there, which brings equal rows together.
    Nearly all rows differ, so a table of the distinct ones would only fill the memory."""
    ts = parse_instant("t_1h", tz)
    same = Window.partitionBy(*BRONZE_COLUMNS).orderBy("batch_id")
    rows = bronze.repartition("batch_id").withColumn("_repeats", F.lag(F.lit(1)).over(same))
    return rows.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("q").isNull(), 1)).alias("n_null_flow"),
        F.count(F.when(F.col("q") < 0, 1)).alias("n_negative_flow"),
        F.count(F.when(ts.isNull(), 1)).alias("n_bad_time"), F.count("_repeats").alias("n_repeated"),
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))


def late_arrival_report(bronze: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Records by delivery delay (landing minus reading time, hours): early, on time
    (<= 3 h), late (<= 48 h), very late; with the greatest delay of each bucket."""
    ts = parse_instant("t_1h", tz)
    delay = (F.unix_micros("fetched_at") - F.unix_micros(ts)) / HOUR_US
    d = bronze.select(delay.alias("delay")).where(F.col("delay").isNotNull())
    bucket = (F.when(F.col("delay") < 0, "early").when(F.col("delay") <= 3, "on_time")
              .when(F.col("delay") <= 48, "late").otherwise("very_late"))
    return d.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.max("delay").alias("max_delay_hours"))


def duplicate_readings_report(bronze: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """(sensor, instant) keys reported more than once, with their batches and distinct
    flow values; ``conflicting`` when the flows disagree.

    A sensor's rows meet in one partition, where the few keys with several rows are picked first."""
    r = bronze.select(F.col("iu_ac").alias("sensor_id"), parse_instant("t_1h", tz).alias("ts"), "batch_id", "q")
    r = r.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()).repartition("sensor_id")
    several = r.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("sensor_id", "ts"))).where("_n > 1")
    g = several.groupBy("sensor_id", "ts").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.countDistinct("batch_id").alias("n_batches"),
                                         F.countDistinct("q").alias("n_flow_values"))
    return g.withColumn("conflicting", F.col("n_flow_values") > 1)


def validate_readings(bronze: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Every record with the sorted list of checks it fails and ``is_valid``."""
    ts = parse_instant("t_1h", tz)
    geo = F.col("geo_point_2d")
    checks = F.array(
        F.when(F.col("iu_ac").isNull() | (F.trim("iu_ac") == ""), F.lit("missing_sensor")),
        F.when(ts.isNull(), F.lit("bad_time")),
        F.when(F.col("q").isNull(), F.lit("missing_flow")),
        F.when(F.col("q") < 0, F.lit("negative_flow")),
        F.when(F.col("k").isNotNull() & ((F.col("k") < 0) | (F.col("k") > 100)), F.lit("occupancy_range")),
        F.when(geo.isNull() | geo["lon"].isNull() | geo["lat"].isNull(), F.lit("missing_location")))
    reasons = F.array_sort(F.filter(checks, lambda x: x.isNotNull()))
    return bronze.select("*", reasons.alias("reasons")).withColumn("is_valid", F.size("reasons") == 0)


def reason_counts(validated: DataFrame) -> DataFrame:
    """Rows per failed check."""
    return (validated.select(F.explode("reasons").alias("reason")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def truncated_fetch_report(responses: DataFrame) -> DataFrame:
    """Per requested day: fetches, failed fetches, the largest page received, the largest
    count the service reported, and whether the record cap cut data off."""
    ok = F.col("status_code") == 200
    size = F.when(F.col("results").isNotNull(), F.size("results"))
    return responses.groupBy("request_day").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(~ok, 1)).alias("n_errors"),
        F.max(F.when(ok, size)).alias("max_records"), F.max("total_count").alias("max_total_count"),
        F.coalesce(F.max(F.when(ok, F.col("total_count") > size)), F.lit(False)).alias("truncated"))
