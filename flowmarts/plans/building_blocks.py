"""The building-block operators, each run on its own over the landed tables.

Every function takes ``(spark, tables_dir)`` and returns the operator's output, so a
single step (a scan, a sink round trip, a projection, a join, a sort or a column
function) can be inspected or timed without the job around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions import temporal as TF
from flowmarts.functions.nested import series_length as _series_length
from flowmarts.operators import marts as M
from flowmarts.operators import periods as P
from flowmarts.operators import weather as W
from flowmarts.operators.joins import match_intervals
from flowmarts.operators.readings import drop_missing_flow as _drop, typed_readings
from flowmarts.operators.readings import limit_records as _limit
from flowmarts.plans import inputs, landing, refresh
from flowmarts.session import work_dir
from flowmarts.sources.readers import read_bronze_json, read_calendar_json, read_hourly_documents, unnest_results
from flowmarts.sources.sinks import append_json_batches, replace_json_snapshot, write_named_mart

TZ = CITY_TZ


# --- scans and sinks ------------------------------------------------------------------

def scan_json_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the responses as JSON batch folders, then read every batch back as one table."""
    bronze = f"{work_dir(spark, 'json-batches')}/raw"
    append_json_batches(landing.landed_records(inputs.responses(spark, tables_dir), TZ), bronze)
    return read_bronze_json(spark, bronze).select(*landing.BRONZE_ORDER)


def scan_json_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the calendar as a JSON snapshot and read it back with its declared schema."""
    path = f"{work_dir(spark, 'json-calendar')}/calendar"
    replace_json_snapshot(inputs.calendar(spark, tables_dir), path)
    return read_calendar_json(spark, path)


def scan_hourly_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the forecast documents as JSON, read them back and expose their hourly arrays."""
    path = f"{work_dir(spark, 'json-weather')}/docs"
    replace_json_snapshot(inputs.forecasts(spark, tables_dir), path)
    return read_hourly_documents(spark, path).select("fetched_at", "latitude", "longitude", "hourly.*")


def unnest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the successful responses, one row per element, in array order."""
    ok = inputs.responses(spark, tables_dir).where(F.col("status_code") == 200)
    return unnest_results(ok, keep=["fetched_at", "request_day"])


def sink_json_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed records twice to one bronze folder: both copies are kept."""
    bronze = f"{work_dir(spark, 'append')}/raw"
    records = landing.landed_records(inputs.responses(spark, tables_dir), TZ)
    append_json_batches(records, bronze)
    append_json_batches(records, bronze)
    return read_bronze_json(spark, bronze).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_records"))


def sink_json_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a calendar snapshot twice: only the last version remains."""
    path = f"{work_dir(spark, 'snapshot')}/calendar"
    cal = inputs.calendar(spark, tables_dir)
    replace_json_snapshot(cal, path)
    replace_json_snapshot(P.filter_zone(cal, "Zone C"), path)
    return read_calendar_json(spark, path)


def sink_named_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write two marts under one root, then replace one of them; list both."""
    root = work_dir(spark, "marts")
    clean = inputs.clean(spark, tables_dir)
    write_named_mart(M.segment_ranking(clean), root, "top_troncons")
    write_named_mart(M.hourly_profile(clean), root, "debit_horaire")
    write_named_mart(M.hourly_profile(clean), root, "debit_horaire")
    return (spark.read.parquet(f"{root}/top_troncons").select(F.lit("top_troncons").alias("mart"))
            .unionByName(spark.read.parquet(f"{root}/debit_horaire").select(F.lit("debit_horaire").alias("mart")))
            .groupBy("mart").agg(F.count(F.lit(1)).alias("n_rows")))


# --- projections and filters -----------------------------------------------------------

def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records projected to the silver columns, null flows included."""
    return typed_readings(inputs.bronze(spark, tables_dir), TZ)


def drop_missing_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop(typed_readings(inputs.bronze(spark, tables_dir), TZ))


def project_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar row reduced to a label and two typed bounds."""
    return P.project_periods(inputs.calendar(spark, tables_dir), TZ)


def filter_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_zone(inputs.calendar(spark, tables_dir), "Zone C")


def flag_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading time paired with every Zone C period and the three-valued flag
    whether the period contains it: null where a time or bound is missing, unless the other
    bound already rules it out. Both sides are small: hours of the data and calendar rows."""
    times = inputs.clean(spark, tables_dir).select("ts").distinct()
    pairs = times.crossJoin(inputs.periods(spark, tables_dir).select("period", "starts_at", "ends_at"))
    return pairs.withColumn("in_period", P.in_interval("ts", "starts_at", "ends_at"))


def slice_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of the city point's latest document, cut to seven days."""
    doc = W.cut_days(W.latest_document(inputs.forecasts(spark, tables_dir)), 7)
    return W.snapshot_hours(doc, TZ)


# --- joins -----------------------------------------------------------------------------

def period_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct reading instant, the Zone C periods whose bounds contain it: the
    range join behind the holiday marts, without materialising non-matching pairs."""
    keys = inputs.clean(spark, tables_dir).select("ts").where(F.col("ts").isNotNull()).distinct()
    p = inputs.periods(spark, tables_dir).where(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull())
    return match_intervals(keys, "ts", p, "starts_at", "ends_at")


def left_join_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings left-joined by hour to every row of the city weather snapshot."""
    clean = inputs.clean(spark, tables_dir).withColumn("_hour", TF.floor_hour("ts"))
    hours = slice_weather(spark, tables_dir).select(TF.floor_hour("ts").alias("_wh"), "temperature", "precipitation",
                                                    "wind")
    return clean.join(hours, clean["_hour"] == hours["_wh"], "left").drop("_hour", "_wh")


# --- aggregations and sorts ------------------------------------------------------------

def agg_segment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_profile(inputs.clean(spark, tables_dir), sort=False)


def agg_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.segment_ranking(inputs.clean(spark, tables_dir), sort=False)


def agg_period_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flow_by_holiday(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))


def agg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_by_weather(inputs.clean(spark, tables_dir), slice_weather(spark, tables_dir), sort=False)


def sort_segment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_profile(inputs.clean(spark, tables_dir), sort=True)


def sort_flow_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.segment_ranking(inputs.clean(spark, tables_dir), sort=True)


def sort_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_by_weather(inputs.clean(spark, tables_dir), slice_weather(spark, tables_dir), sort=True)


def limit_records(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` clean readings by time, sensor and landing (a top-n extract)."""
    order = [F.col("ts").asc_nulls_last(), F.col("sensor_id").asc_nulls_last(), F.col("batch_id").asc_nulls_last(),
             F.col("flow").asc_nulls_last(), "fetched_at", "segment", "occupancy", "state", "location.lon", "location.lat"]
    return _limit(inputs.clean(spark, tables_dir, lineage=True), n, order)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows saved per dataset by the refresh, counted while writing."""
    return refresh.run_all_stages(spark, tables_dir, None, TZ)


# --- column functions ------------------------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = inputs.bronze(spark, tables_dir)
    return b.select("t_1h", TF.parse_instant("t_1h", TZ).alias("ts"))


def time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct reading instant: local wall-clock time, hour, weekday, date, hour floor
    and the batch-label rendering."""
    ts = inputs.clean(spark, tables_dir).select("ts").distinct()
    return ts.select("ts", TF.local_time("ts", TZ).alias("local_time"), TF.hour_of_day("ts", TZ).alias("hour_of_day"),
                     TF.day_of_week("ts", TZ).alias("day_of_week"), TF.local_date("ts", TZ).alias("local_date"),
                     TF.floor_hour("ts").alias("hour_start"), TF.format_local("ts", TZ, "yyyy/MM/dd").alias("day_key"),
                     TF.batch_label("ts", TZ).alias("batch_label"))


def series_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in each landed forecast document."""
    return inputs.forecasts(spark, tables_dir).select("fetched_at", "latitude", "longitude",
                                                      _series_length("hourly.time").alias("n_hours"))
