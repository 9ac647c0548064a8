"""Jobs over the landed tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They compose the operators; none restates an operator's logic. Jobs whose purpose is to
save a table write it below the session's shared folder and return what was saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import local_time
from flowmarts.functions.text import with_label_key
from flowmarts.operators import approx as A
from flowmarts.operators import city as C
from flowmarts.operators import congestion as J
from flowmarts.operators import history as H
from flowmarts.operators import marts as M
from flowmarts.operators import periods as P
from flowmarts.operators import quality as Q
from flowmarts.operators import sensors as S
from flowmarts.operators import series as T
from flowmarts.operators import weather as W
from flowmarts.operators.readings import DEDUPED_COLUMNS
from flowmarts.operators.readings import filter_day as _filter_day
from flowmarts.plans import inputs
from flowmarts.plans import landing as L
from flowmarts.plans import recovery
from flowmarts.plans import refresh, release
from flowmarts.plans import upsert as U
from flowmarts.schemas import SILVER_COLUMNS
from flowmarts.session import work_dir
from flowmarts.sources.readers import read_bronze_json, read_calendar_json, read_silver
from flowmarts.sources.sinks import overwrite_parquet, write_named_mart

TZ = CITY_TZ


def _saved_mart(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, "gold")
    write_named_mart(df, root, name)
    return spark.read.parquet(f"{root}/{name}")


# --- silver --------------------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and clean all landed records into a freshly overwritten silver table."""
    path = f"{work_dir(spark, 'silver')}/silver"
    refresh.bronze_to_silver(spark, inputs.bronze(spark, tables_dir), path, TZ)
    return read_silver(spark, path)


def filter_day(spark: SparkSession, tables_dir: str, day: str = "2024-06-12") -> DataFrame:
    """Readings of one local day (default 2024-06-12)."""
    return _filter_day(inputs.clean(spark, tables_dir), dt.date.fromisoformat(day), TZ)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per (sensor, instant), latest landed version."""
    return inputs.deduped(spark, tables_dir)


def silver_partitioned_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by local date; returns the table read back."""
    path = f"{work_dir(spark, 'silver-by-day')}/silver"
    refresh.silver_partitioned_by_day(inputs.clean(spark, tables_dir), path, TZ)
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "day")


# --- segment marts -------------------------------------------------------------------

def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly profile mart (saved), sorted by segment and hour."""
    mart = _saved_mart(spark, M.hourly_profile(inputs.clean(spark, tables_dir)), "debit_horaire")
    return mart.orderBy(F.col("segment").asc_nulls_first(), F.col("hour_of_day").asc_nulls_first())


def segment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment ranking mart (saved), highest mean flow first."""
    mart = _saved_mart(spark, M.segment_ranking(inputs.clean(spark, tables_dir)), "top_troncons")
    return mart.orderBy(F.col("avg_flow").desc(), F.col("segment").asc_nulls_first())


def top_segments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return M.top_segments(M.segment_ranking(inputs.clean(spark, tables_dir), sort=False), k)


def segment_rank_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.segment_rank_dense(M.segment_ranking(inputs.clean(spark, tables_dir), sort=False))


def peak_hour_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.peak_hour_per_segment(M.hourly_profile(inputs.clean(spark, tables_dir), sort=False))


def hourly_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_profile_wide(M.hourly_profile(inputs.clean(spark, tables_dir), sort=False))


def hourly_profile_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_profile_normalized(with_label_key(inputs.clean(spark, tables_dir)))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.weekday_hour_profile(inputs.deduped(spark, tables_dir, location=False))


def daily_segment_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_segment_flow(inputs.deduped(spark, tables_dir, location=False), TZ)


def top_segments_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_segments_per_day(M.daily_segment_flow(inputs.deduped(spark, tables_dir, location=False), TZ), 3)


def rolling_7day_segment_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rolling_7day_segment_flow(M.daily_segment_flow(inputs.deduped(spark, tables_dir, location=False), TZ))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.week_over_week_change(M.daily_segment_flow(inputs.deduped(spark, tables_dir, location=False), TZ))


def segment_flow_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.segment_flow_median(inputs.deduped(spark, tables_dir))


def occupancy_flow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.occupancy_flow_curve(inputs.deduped(spark, tables_dir))


def baseline_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.baseline_deviation(inputs.deduped(spark, tables_dir, location=False))


def flow_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.flow_outliers(inputs.deduped(spark, tables_dir, location=False))


# --- holidays ------------------------------------------------------------------------

def flow_by_holiday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday mart (saved): mean flow per pair flag, as the refresh computes it."""
    mart = P.flow_by_holiday(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))
    return _saved_mart(spark, mart, "trafic_vacances")


def flow_by_holiday_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flow_by_holiday_once(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))


def flow_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flow_by_period(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))


def holiday_periods_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.holiday_periods_clean(inputs.calendar(spark, tables_dir), TZ)


def holiday_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.holiday_days(P.holiday_periods_clean(inputs.calendar(spark, tables_dir), TZ), TZ)


def calendar_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.calendar_anomalies(inputs.calendar(spark, tables_dir), TZ)


def holiday_effect_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = P.with_in_period(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))
    return P.holiday_effect_by_segment(flagged)


def holiday_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = P.with_in_period(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))
    return P.holiday_hourly_profile(flagged)


# --- weather -------------------------------------------------------------------------

def weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.hourly(spark, tables_dir, TZ)


def weather_rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that :func:`weather_hourly` rejects for a missing array."""
    return W.rejected_documents(inputs.forecasts(spark, tables_dir))


def latest_forecast_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.latest_hours(spark, tables_dir, TZ)


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.forecast_revision_spread(inputs.hourly(spark, tables_dir, TZ))


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_daily_summary(inputs.city_hours(spark, tables_dir, TZ), TZ)


def flow_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather mart (saved): mean flow per exact temperature and precipitation of the
    landed city snapshot, sorted by precipitation then temperature."""
    root = work_dir(spark, "landed")
    _, snapshot = refresh.landed_dimensions(spark, tables_dir, root, "Zone C", TZ)
    mart = W.flow_by_weather(inputs.clean(spark, tables_dir), W.snapshot_hours(snapshot, TZ))
    saved = _saved_mart(spark, mart, "trafic_meteo")
    return saved.orderBy(F.col("precipitation").asc_nulls_first(), F.col("temperature").asc_nulls_first())


def flow_by_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_by_weather_history(inputs.clean(spark, tables_dir), inputs.city_hours(spark, tables_dir, TZ))


def flow_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_temperature_correlation(inputs.deduped(spark, tables_dir), inputs.city_hours(spark, tables_dir, TZ))


def rain_effect_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rain_effect_by_segment(inputs.deduped(spark, tables_dir), inputs.city_hours(spark, tables_dir, TZ))


def flow_by_precipitation_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_by_precipitation_band(inputs.deduped(spark, tables_dir), inputs.city_hours(spark, tables_dir, TZ))


def flow_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flow_by_temperature_band(inputs.deduped(spark, tables_dir), inputs.city_hours(spark, tables_dir, TZ))


def flow_with_asof_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    point = W.weather_hourly(W.at_point(inputs.forecasts(spark, tables_dir)), TZ)
    return W.flow_with_asof_forecast(inputs.deduped(spark, tables_dir), point)


def flow_by_weather_asof_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    point = W.weather_hourly(W.at_point(inputs.forecasts(spark, tables_dir)), TZ)
    return W.flow_by_asof_band(inputs.deduped(spark, tables_dir), point, inputs.city_hours(spark, tables_dir, TZ))


def segment_holiday_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = P.with_in_period(inputs.deduped(spark, tables_dir, location=False), inputs.periods(spark, tables_dir),
                               inputs.clean(spark, tables_dir))
    return P.segment_holiday_weekday_profile(flagged, TZ)


def readings_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    point = W.weather_hourly(W.at_point(inputs.forecasts(spark, tables_dir)), TZ)
    return W.readings_without_weather(inputs.deduped(spark, tables_dir), point, TZ)


def flow_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean flow over every combination of holiday, wet hour and weekend, with subtotals.

    The three dimensions depend only on the instant, so readings are reduced per instant
    first and the cube runs over a handful of base cells.
    """
    readings = inputs.deduped(spark, tables_dir)
    totals = P.instant_totals(readings)
    flags = P.instant_flags(readings, inputs.periods(spark, tables_dir))
    keyed = totals.join(flags, "ts", "left")
    keyed = W.with_hour_weather(keyed, inputs.city_hours(spark, tables_dir, TZ), ["precipitation"])
    dow = F.dayofweek(local_time("ts", TZ))
    base = keyed.select("in_period", (F.col("precipitation") > 0).alias("is_wet"),
                        dow.isin(1, 7).alias("is_weekend"), "_s", "_c")
    cells = base.groupBy("in_period", "is_wet", "is_weekend").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    cube = cells.cube("in_period", "is_wet", "is_weekend").agg(
        F.grouping_id().cast("int").alias("level"), (F.sum("_s") / F.sum("_c")).alias("avg_flow"),
        F.sum("_c").alias("n_readings"))
    return cube.select("in_period", "is_wet", "is_weekend", "level", "avg_flow", "n_readings")


# --- city reports --------------------------------------------------------------------

def _zone_holidays(spark: SparkSession, tables_dir: str, zone: str = "Zone C") -> DataFrame:
    return holiday_days(spark, tables_dir).where(F.col("zone_name") == zone)


def daily_city_overview(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The dashboard's daily table: traffic, congestion, weather and holidays of every day.
    Written to ``path``, where it replaces the table of the run before."""
    path = path or f"{work_dir(spark, 'dashboard')}/daily_city_overview"
    overwrite_parquet(C.daily_city_overview(inputs.deduped(spark, tables_dir), weather_daily_summary(spark, tables_dir),
                                            _zone_holidays(spark, tables_dir), TZ), path)
    return spark.read.parquet(path)


def daily_flow_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late and revised data change a day's published traffic."""
    return C.daily_flow_restatement(inputs.clean(spark, tables_dir, TZ, lineage=True), TZ)


def holiday_changeover_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and return traffic around school holidays, against its usual level."""
    return C.holiday_changeover_traffic(inputs.deduped(spark, tables_dir, location=False),
                                        _zone_holidays(spark, tables_dir), tz=TZ)


def congestion_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much rain and school holidays change how often roads are congested."""
    readings = inputs.deduped(spark, tables_dir, location=False)
    flags = P.instant_flags(inputs.clean(spark, tables_dir), inputs.periods(spark, tables_dir))
    return C.congestion_factors(readings, flags, inputs.city_hours(spark, tables_dir, TZ))


def forecast_skill_by_lead_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far to trust weather forecasts, by days ahead."""
    return W.forecast_skill_by_lead_day(inputs.hourly(spark, tables_dir, TZ), TZ)


def traffic_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly traffic index of the city over sensors and hours that both months have."""
    return H.traffic_index(inputs.deduped(spark, tables_dir, columns=["sensor_id", "ts", "flow", "hour_of_day", "day_of_week"]), TZ)


def forecast_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table for traffic forecasts: each reading beside only what was known at its time."""
    readings, versions = inputs.deduped(spark, tables_dir, location=False), inputs.clean(spark, tables_dir, TZ, lineage=True)
    point = W.weather_hourly(W.at_point(inputs.forecasts(spark, tables_dir)), TZ)
    # the versions have all instants of the readings, without the work of de-duplication
    return H.forecast_training_table(readings, versions, W.forecasts_known_at(versions, point),
                                     P.instant_flags(versions, inputs.periods(spark, tables_dir)))


def recover_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add readings to silver that the raw responses hold but the landed batches lack."""
    root = work_dir(spark, "recovery")
    overwrite_parquet(inputs.deduped(spark, tables_dir), f"{root}/silver")
    recovered = recovery.recover_missing_readings(
        spark, inputs.responses(spark, tables_dir), f"{root}/silver", f"{root}/recovered", TZ)
    return recovered.select(*(c for c in DEDUPED_COLUMNS if c != "batch_id"))


# --- gold refresh --------------------------------------------------------------------

def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four marts from a freshly written silver and the landed snapshots."""
    root = work_dir(spark, "silver-to-gold")
    cal, wx = refresh.landed_dimensions(spark, tables_dir, f"{root}/landed", "Zone C", TZ)
    refresh.bronze_to_silver(spark, inputs.bronze(spark, tables_dir), f"{root}/silver", TZ)
    return refresh.silver_to_gold(spark, read_silver(spark, f"{root}/silver"), cal, wx, f"{root}/gold", TZ)


def run_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.run_all_stages(spark, tables_dir, None, TZ)


def publish_gold_tables(spark: SparkSession, tables_dir: str, database: str = refresh.DEFAULT_DATABASE) -> DataFrame:
    """Publish the four marts as ``database.gold_<mart>`` catalog tables, with their files in the
    warehouse, where they outlast the scratch folder."""
    root = work_dir(spark, "publish")
    cal, wx = refresh.landed_dimensions(spark, tables_dir, f"{root}/landed", "Zone C", TZ)
    refresh.bronze_to_silver(spark, inputs.bronze(spark, tables_dir), f"{root}/silver", TZ)
    marts = refresh.build_marts(read_silver(spark, f"{root}/silver"), cal, wx, TZ)
    return refresh.publish_gold_tables(spark, marts, database, f"{_warehouse(spark)}/{database}_tables")


def release_gold_marts(spark: SparkSession, tables_dir: str, times: tuple[str | None, ...] = ("2024-10-01T00:00:00Z", None),
                       root: str | None = None) -> DataFrame:
    """Release the marts as of each of ``times`` (None: all data) and report what the last
    release changed. Readers find the current marts at ``root``, by default a folder of the
    warehouse, and as catalog tables."""
    root = root or f"{_warehouse(spark)}/traffic_marts"
    numbers = []
    for time in times:
        def known(df: DataFrame, until: str | None = time) -> DataFrame:
            return df if until is None else df.where(F.col("fetched_at") < F.lit(until).cast("timestamp"))

        silver = f"{work_dir(spark, 'release')}/silver"
        refresh.bronze_to_silver(spark, known(inputs.bronze(spark, tables_dir)), silver, TZ)
        snapshot = W.cut_days(W.latest_document(known(inputs.forecasts(spark, tables_dir))), 7)
        marts = refresh.build_marts(read_silver(spark, silver), P.filter_zone(inputs.calendar(spark, tables_dir)), snapshot, TZ)
        numbers.append(release.release_marts(spark, marts, root))
    release.publish_release(spark, root)
    return release.release_changes(spark, root, numbers[-1], numbers[-2] if len(numbers) > 1 else numbers[-1] - 1)


# --- quality -------------------------------------------------------------------------

def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.batch_quality_report(inputs.bronze(spark, tables_dir), TZ)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrival_report(inputs.bronze(spark, tables_dir), TZ)


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_readings_report(inputs.bronze(spark, tables_dir), TZ)


def truncated_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.truncated_fetch_report(inputs.responses(spark, tables_dir))


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every record once (written to the shared folder), then route valid rows,
    cleaned, to silver and invalid rows with their reasons to quarantine."""
    root = work_dir(spark, "quarantine")
    refresh.quarantine(spark, inputs.bronze(spark, tables_dir), root, TZ)
    return spark.read.parquet(f"{root}/validated").select(
        "batch_id", "fetched_at", "iu_ac", "t_1h", "q", "k", "reasons", "is_valid")


# --- landing -------------------------------------------------------------------------

def land_traffic_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the 200 responses as bronze batch folders; returns the landed records."""
    bronze_dir = f"{work_dir(spark, 'bronze')}/raw"
    L.land_traffic_responses(spark, inputs.responses(spark, tables_dir), bronze_dir, TZ)
    return read_bronze_json(spark, bronze_dir).select(*L.BRONZE_ORDER)


def land_holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'calendar')}/vacances"
    L.land_holiday_calendar(inputs.calendar(spark, tables_dir), path, "Zone C", 100)
    return read_calendar_json(spark, path)


def land_weather_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'weather')}/meteo"
    L.land_weather_snapshot(inputs.forecasts(spark, tables_dir), path)
    return L.read_weather_snapshot(spark, path)


# --- approximate summaries -----------------------------------------------------------

def approx_distinct_sensors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_sensors_per_day(inputs.clean(spark, tables_dir), TZ)


def approx_flow_quantiles_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_flow_quantiles(inputs.clean(spark, tables_dir))


def approx_top_segments_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.heavy_hitters(inputs.clean(spark, tables_dir), "segment", 0.01)


def sample_readings_by_segment(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    s = A.stratified_sample(inputs.clean(spark, tables_dir), "segment", 1000, seed)
    return s.select("sensor_id", "segment", "ts", "flow", "occupancy", "state", "fraction")


# --- sensors and series --------------------------------------------------------------

def sensor_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sensor_registry(inputs.clean(spark, tables_dir, TZ, lineage=True))


def sensor_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sensor_label_history(inputs.clean(spark, tables_dir))


def sensor_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sensor_daily_coverage(inputs.clean(spark, tables_dir), TZ)


def sensor_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sensor_missing_hours(inputs.clean(spark, tables_dir))


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.stuck_sensor_runs(inputs.deduped(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.congestion_episodes(inputs.deduped(spark, tables_dir, columns=["sensor_id", "ts", "flow", "occupancy", "state"]))


def congestion_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where congestion moves: how often it follows or precedes congestion at the nearest sensors."""
    neighbours = J.sensor_neighbours(S.sensor_positions(inputs.bronze(spark, tables_dir)))
    return J.congestion_spread(congestion_episodes(spark, tables_dir), neighbours)


def traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole traffic jams: where each began, how long it lasted and how far it reached."""
    positions = S.sensor_positions(inputs.bronze(spark, tables_dir)).checkpoint()
    return J.traffic_jams(congestion_episodes(spark, tables_dir), J.sensor_neighbours(positions), positions)


def gap_fill_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.gap_fill_interpolation(inputs.deduped(spark, tables_dir))


def nearest_weather_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.nearest_weather_location(inputs.bronze(spark, tables_dir), W.grid_points(inputs.forecasts(spark, tables_dir)))


def flow_by_weather_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    nearest = nearest_weather_location(spark, tables_dir)
    return W.flow_by_band_at_nearest(inputs.deduped(spark, tables_dir), nearest, inputs.latest_hours(spark, tables_dir, TZ))


def sensor_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = nearest_weather_location(spark, tables_dir).select("sensor_id", "lon", "lat")
    labels = S.latest_labels(inputs.clean(spark, tables_dir, TZ, lineage=True))
    return S.sensor_corridors(nodes, labels)


def upsert_silver_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed batches, in fetched_at order and in two runs, into a keyed silver
    table; returns the final table."""
    root = work_dir(spark, "upsert")
    clean = inputs.clean(spark, tables_dir, TZ, lineage=True)
    return U.upsert_in_runs(spark, clean, root)


def withdraw_landed_batches(spark: SparkSession, tables_dir: str, prefix: str = "traffic_20240612_",
                            root: str | None = None) -> DataFrame:
    """Take the batches whose label starts with ``prefix`` (by default the fetches of one day) back
    out of the keyed silver table and the gold marts at ``root``; returns the readings that changed.
    The landed batches themselves stay as they are."""
    root = root or work_dir(spark, "withdraw")
    clean = inputs.clean(spark, tables_dir, TZ, lineage=True)
    U.merge_batches(spark, root, clean, TZ)
    faulty = inputs.bronze(spark, tables_dir).where(F.col("batch_id").startswith(prefix)).select("batch_id")
    changed = U.withdraw_batches(spark, root, clean, faulty, TZ)
    cal, wx = refresh.landed_dimensions(spark, tables_dir, f"{root}/landed", "Zone C", TZ)
    refresh.silver_to_gold(spark, U.without_withdrawn(spark, root, clean), cal, wx, f"{root}/gold", TZ)
    return changed


# --- reports produced alongside other jobs --------------------------------------------

def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-200 traffic responses, which land nothing: when, status, error kind and text."""
    return L.rejected_responses(inputs.responses(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing each validation check (a record may fail several)."""
    return Q.reason_counts(Q.validate_readings(inputs.bronze(spark, tables_dir), TZ))
