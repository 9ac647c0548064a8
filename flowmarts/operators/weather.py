"""Hourly weather: unnesting forecast documents, choosing one value set per hour, the city
snapshot, and the marts that attach weather to readings.

Weather attributes depend only on a reading's hour, so readings are first reduced per
distinct instant or hour (sums and counts combined map-side), joined to the weather hours
(a table bounded by grid points x hours, broadcast by adaptive execution when measured
small), and only then aggregated. The join never sees individual readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_LATITUDE, CITY_LONGITUDE, CITY_TZ
from flowmarts.functions.geo import haversine_km
from flowmarts.functions.nested import unnest_parallel_arrays
from flowmarts.functions.temporal import floor_hour, local_date, parse_wall_clock

ARRAYS = ["time", "temperature_2m", "precipitation", "windspeed_10m"]
NAMES = ["local_time", "temperature", "precipitation", "wind"]


def _arrays_present():
    cond = F.col("hourly").isNotNull()
    for a in ARRAYS:
        cond = cond & F.col(f"hourly.{a}").isNotNull()
    return cond


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents whose ``hourly`` object or one of its four arrays is missing."""
    missing = F.filter(F.array(*[F.when(F.col("hourly").isNull() | F.col(f"hourly.{a}").isNull(), F.lit(a))
                                 for a in ARRAYS]), lambda x: x.isNotNull())
    return (docs.where(~_arrays_present() | F.col("hourly").isNull())
            .select("latitude", "longitude", "fetched_at", missing.alias("missing_arrays")))


def weather_hourly(docs: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Every document unnested into typed hourly rows, arrays cut to the shortest.

    ``step`` is the position, ``local_time`` the text, ``ts`` the text read as wall-clock
    time in ``tz``. Documents with a missing array yield nothing (see
    :func:`rejected_documents`). Copies of a document yield their hours again.
    """
    zipped = unnest_parallel_arrays(NAMES, [F.col(f"hourly.{a}") for a in ARRAYS])
    rows = docs.where(_arrays_present()).select("latitude", "longitude", "fetched_at",
                                                F.posexplode(zipped).alias("step", "h"))
    return rows.select("latitude", "longitude", "fetched_at", F.col("step").cast("int").alias("step"),
                       F.col("h.local_time").alias("local_time"),
                       parse_wall_clock(F.col("h.local_time"), tz).alias("ts"),
                       F.col("h.temperature").alias("temperature"), F.col("h.precipitation").alias("precipitation"),
                       F.col("h.wind").alias("wind"))


def latest_forecast_per_hour(hourly: DataFrame) -> DataFrame:
    """One value set per (latitude, longitude, ts): the most recently fetched forecast,
    then the lowest step, then the smallest temperature (nulls last)."""
    w = Window.partitionBy("latitude", "longitude", "ts").orderBy(
        F.col("fetched_at").desc(), F.col("step").asc(), F.col("temperature").asc_nulls_last())
    return (hourly.where(F.col("ts").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("latitude", "longitude", "ts", "fetched_at", "temperature", "precipitation", "wind"))


def at_point(df: DataFrame, lat: float = CITY_LATITUDE, lon: float = CITY_LONGITUDE) -> DataFrame:
    """Rows of one grid point (equality on the stored coordinates)."""
    return df.where((F.col("latitude") == F.lit(lat)) & (F.col("longitude") == F.lit(lon)))


def forecast_revision_spread(hourly: DataFrame) -> DataFrame:
    """Per (point, hour): how many distinct forecast rows exist and the range of their
    temperature and precipitation values."""
    rows = hourly.where(F.col("ts").isNotNull()).distinct()
    out = rows.groupBy("latitude", "longitude", "ts").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"), F.min("precipitation").alias("precip_min"),
        F.max("precipitation").alias("precip_max"))
    return out.select("latitude", "longitude", "ts", "n_forecasts", "temp_min", "temp_max",
                      (F.col("temp_max") - F.col("temp_min")).alias("temp_spread"), "precip_min", "precip_max")


def forecast_skill_by_lead_day(hourly: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """How good forecasts are, by the days between their fetch and the hour they are for.

    The truth of a point and hour is its latest forecast, if fetched on the day itself; hours
    without one are left out. All forecasts of an hour meet in one window, which carries the
    truth to the earlier ones. Repeated rows count once.
    """
    latest = Window.partitionBy("latitude", "longitude", "ts").orderBy(
        F.col("fetched_at").desc(), F.col("step").asc(), F.col("temperature").asc_nulls_last())
    truth = F.first(F.struct("fetched_at", "temperature", "precipitation")).over(latest)
    rows = hourly.where(F.col("ts").isNotNull()).distinct().withColumn("truth", truth)
    lead = F.datediff(local_date("ts", tz), local_date("fetched_at", tz))
    known = local_date("truth.fetched_at", tz) == local_date("ts", tz)
    pairs = rows.where(known & (lead > 0)).select(
        lead.alias("lead_day"), F.col("temperature").alias("t"), F.col("truth.temperature").alias("t0"),
        F.col("precipitation").alias("p"), F.col("truth.precipitation").alias("p0"))
    temps = F.col("t").isNotNull() & F.col("t0").isNotNull()
    rains = F.col("p").isNotNull() & F.col("p0").isNotNull()
    wet, foreseen = rains & (F.col("p0") > 0), rains & (F.col("p") > 0)
    return pairs.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("n_compared"), F.avg(F.when(temps, F.col("t"))).alias("temp_forecast"),
        F.avg(F.when(temps, F.col("t0"))).alias("temp_truth"),
        F.avg(F.abs(F.col("t") - F.col("t0"))).alias("temp_error"), F.count(F.when(wet, 1)).alias("n_wet"),
        F.count(F.when(foreseen, 1)).alias("n_wet_forecast"), F.count(F.when(wet & foreseen, 1)).alias("n_hits"))


def weather_daily_summary(city_hours: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Daily weather from one value set per hour: hours, temperature range and mean,
    total precipitation and greatest wind per local date."""
    return city_hours.groupBy(local_date("ts", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"), F.avg("temperature").alias("temp_mean"),
        F.sum("precipitation").alias("precip_total"), F.max("wind").alias("wind_max"))


def latest_document(docs: DataFrame, lat: float = CITY_LATITUDE, lon: float = CITY_LONGITUDE) -> DataFrame:
    """The most recent document of one grid point (greatest fetched_at, then greatest
    generation time); landed copies of it count once. At most one row."""
    return (at_point(docs, lat, lon).orderBy(F.col("fetched_at").desc_nulls_last(),
                                              F.col("generationtime_ms").desc_nulls_last()).limit(1))


def cut_days(doc: DataFrame, days: int = 7) -> DataFrame:
    """Keep the leading array positions whose time text has a date before the first
    time's date plus ``days``; all four arrays are cut at that position (shorter arrays
    stay whole). Adds ``n_hours``, the number of kept time elements."""
    times = F.col("hourly.time")
    limit_date = F.date_add(F.try_to_date(F.substring(F.element_at(times, 1), 1, 10)), days)
    fails = F.transform(times, lambda t: F.coalesce(F.try_to_date(F.substring(t, 1, 10)) >= limit_date, F.lit(True)))
    pos = F.array_position(fails, True)
    keep = F.when(pos == 0, F.size(times)).otherwise(pos - 1)
    hourly = F.struct(*[F.slice(F.col(f"hourly.{a}"), 1, keep).alias(a) for a in ARRAYS])
    return doc.select("latitude", "longitude", "fetched_at", "timezone", hourly.alias("hourly"),
                      F.size(F.slice(times, 1, keep)).alias("n_hours"))


def snapshot_hours(snapshot: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Hourly rows of a weather snapshot; a missing array fails the job."""
    checked = snapshot.select(*[F.coalesce(F.col(f"hourly.{a}"), F.raise_error(
        F.lit(f"weather snapshot without hourly.{a}")).cast(snapshot.schema["hourly"].dataType[a].dataType)).alias(a)
        for a in ARRAYS])
    zipped = unnest_parallel_arrays(NAMES, [F.col(a) for a in ARRAYS])
    rows = checked.select(F.inline(zipped))
    return rows.select(parse_wall_clock(F.col("local_time"), tz).alias("ts"), "temperature", "precipitation", "wind")


def hour_totals(readings: DataFrame) -> DataFrame:
    """Readings reduced per hour bucket: flow sum and count (null time -> null bucket)."""
    return readings.groupBy(floor_hour("ts").alias("_hour")).agg(
        F.sum("flow").alias("_s"), F.count(F.lit(1)).alias("_c"))


def hours_of_instants(totals: DataFrame) -> DataFrame:
    """:func:`hour_totals` from the flow sum and count of each instant."""
    return totals.groupBy(floor_hour("ts").alias("_hour")).agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))


def flow_by_weather(readings: DataFrame, weather_hours: DataFrame, sort: bool = True) -> DataFrame:
    """Mean flow per exact (temperature, precipitation) after a left join of readings to
    every weather row of the same hour. Two weather rows in an hour count a reading
    twice; readings without weather form the (null, null) group. Sorted by
    precipitation (nulls first), then temperature."""
    return flow_by_weather_totals(hour_totals(readings), weather_hours, sort)


def flow_by_weather_totals(totals: DataFrame, weather_hours: DataFrame, sort: bool = True) -> DataFrame:
    """:func:`flow_by_weather` from the readings' :func:`hour_totals`."""
    w = weather_hours.select(floor_hour("ts").alias("_wh"), "temperature", "precipitation")
    j = totals.join(w, totals["_hour"] == w["_wh"], "left")
    out = j.groupBy("temperature", "precipitation").agg((F.sum("_s") / F.sum("_c")).alias("avg_flow"))
    if sort:
        out = out.orderBy(F.col("precipitation").asc_nulls_first(), F.col("temperature").asc_nulls_first())
    return out


def with_hour_weather(readings: DataFrame, hours: DataFrame, cols: list[str]) -> DataFrame:
    """Readings plus ``cols`` of the weather row whose ``ts`` equals the reading's hour
    (at most one per hour); null when none."""
    w = hours.select(F.col("ts").alias("_wts"), *cols)
    r = readings.withColumn("_hour", floor_hour("ts"))
    return r.join(F.broadcast(w), r["_hour"] == w["_wts"], "left").drop("_wts", "_hour")


def flow_by_weather_history(readings: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Mean flow and count per exact (temperature, precipitation) using one weather row
    per hour from the whole forecast history."""
    t = hour_totals(readings)
    w = city_hours.select(F.col("ts").alias("_wts"), "temperature", "precipitation")
    j = t.join(w, t["_hour"] == w["_wts"], "left")
    return j.groupBy("temperature", "precipitation").agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def flow_temperature_correlation(readings: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Per segment: matched (flow, temperature) pairs and their Pearson correlation (null
    under two pairs or with a constant variable)."""
    m = with_hour_weather(readings, city_hours, ["temperature"]).where(F.col("temperature").isNotNull())
    out = m.groupBy("segment").agg(F.count(F.lit(1)).alias("n_pairs"), F.corr("flow", "temperature").alias("_r"),
                                   F.var_pop("flow").alias("_vf"), F.var_pop("temperature").alias("_vt"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_vf") > 0) & (F.col("_vt") > 0)
    return out.select("segment", "n_pairs", F.when(ok, F.col("_r")).alias("corr"))


def rain_effect_by_segment(readings: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Per segment: mean flow and count in dry and wet hours and the wet/dry ratio."""
    m = with_hour_weather(readings, city_hours, ["precipitation"]).where(F.col("precipitation").isNotNull())
    dry, wet = F.col("precipitation") == 0, F.col("precipitation") > 0
    out = m.groupBy("segment").agg(
        F.avg(F.when(dry, F.col("flow"))).alias("avg_flow_dry"), F.count(F.when(dry, 1)).alias("n_dry"),
        F.avg(F.when(wet, F.col("flow"))).alias("avg_flow_wet"), F.count(F.when(wet, 1)).alias("n_wet"))
    return out.withColumn("ratio", F.when(F.col("avg_flow_dry") != 0, F.col("avg_flow_wet") / F.col("avg_flow_dry")))


def rain_band(p) -> F.Column:
    """Rain intensity band of an hourly precipitation in mm."""
    p = F.col(p) if isinstance(p, str) else p
    return (F.when(p == 0, "dry").when((p > 0) & (p < 2.5), "light").when((p >= 2.5) & (p < 7.6), "moderate")
            .when(p >= 7.6, "heavy").otherwise("unknown"))


def flow_by_precipitation_band(readings: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Mean flow and count per rain band of the city weather at the reading's hour."""
    t = hour_totals(readings)
    w = city_hours.select(F.col("ts").alias("_wts"), "precipitation")
    j = t.join(w, t["_hour"] == w["_wts"], "left")
    return j.groupBy(rain_band("precipitation").alias("band")).agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def flow_by_temperature_band(readings: DataFrame, city_hours: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean flow and count per ``width``-degree temperature band at the reading's hour."""
    t = hour_totals(readings)
    w = city_hours.select(F.col("ts").alias("_wts"), "temperature")
    j = t.join(w, t["_hour"] == w["_wts"], "left")
    band = (F.lit(width) * F.floor(F.col("temperature") / width)).cast("double")
    return j.groupBy(band.alias("band_start")).agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def readings_without_weather(readings: DataFrame, point_hours: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Per local day: readings, and readings whose hour has no weather row at all."""
    per = readings.groupBy(local_date("ts", tz).alias("day"), floor_hour("ts").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_c"))
    have = point_hours.where(F.col("ts").isNotNull()).select(F.col("ts").alias("_wts")).distinct()
    j = per.join(have.withColumn("_m", F.lit(True)), per["_hour"] == have["_wts"], "left")
    return j.groupBy("day").agg(F.sum("_c").alias("n_readings"),
                                F.sum(F.when(F.col("_m").isNull(), F.col("_c")).otherwise(0)).alias("n_unmatched"))


def forecasts_known_at(readings: DataFrame, point_hourly: DataFrame) -> DataFrame:
    """For each distinct instant of ``readings`` the forecast for its hour as known then: among rows
    of that hour fetched at or before the instant, the latest fetch, then the lowest step, then the
    smallest temperature (nulls last). Instants without one are left out."""
    keys = readings.select("ts").distinct().withColumn("_hour", floor_hour("ts"))
    w = point_hourly.where(F.col("ts").isNotNull()).select(
        F.col("ts").alias("_wts"), F.col("fetched_at").alias("forecast_fetched_at"), "step", "temperature",
        "precipitation")
    cand = keys.join(w, (keys["_hour"] == w["_wts"]) & (w["forecast_fetched_at"] <= keys["ts"]))
    best = cand.groupBy("ts").agg(F.min_by(
        F.struct("forecast_fetched_at", "temperature", "precipitation"),
        F.struct(-F.unix_micros("forecast_fetched_at"), F.col("step"), F.col("temperature").isNull(),
                 F.col("temperature"))).alias("b"))
    return best.select("ts", "b.*")


def flow_with_asof_forecast(readings: DataFrame, point_hourly: DataFrame) -> DataFrame:
    """Each reading with the forecast for its hour as known at reading time.

    The choice depends only on the reading's instant, so it is made once per distinct
    instant (a small table) and joined back on ``ts``.
    """
    best = forecasts_known_at(readings, point_hourly).withColumnRenamed("ts", "_bts")
    j = readings.join(best, readings["ts"] == best["_bts"], "left")
    return j.select("sensor_id", "ts", "flow", "forecast_fetched_at", "temperature", "precipitation")


def grid_points(docs: DataFrame) -> DataFrame:
    """Distinct forecast grid points."""
    return docs.select(F.col("latitude").alias("grid_latitude"), F.col("longitude").alias("grid_longitude")).where(
        F.col("grid_latitude").isNotNull() & F.col("grid_longitude").isNotNull()).distinct()


def nearest_point(sensors: DataFrame, points: DataFrame) -> DataFrame:
    """Each sensor (``lon``, ``lat``) with its nearest grid point by great-circle distance;
    ties go to the smallest latitude, then longitude.

    The grid is a small dimension (its size is checked by the caller); it is packed into
    one array row, broadcast, and every sensor scans it in place, so no sensor x point
    rows are produced.
    """
    grid = points.agg(F.collect_list(F.struct("grid_latitude", "grid_longitude")).alias("_grid"))
    j = sensors.join(F.broadcast(grid), F.lit(True))

    def candidate(g):
        d = haversine_km(F.col("lat"), F.col("lon"), g["grid_latitude"], g["grid_longitude"])
        # distances equal to a micrometre count as ties, which go to the smaller coordinates
        return F.struct(F.round(d, 9).alias("_key"), g["grid_latitude"].alias("grid_latitude"),
                        g["grid_longitude"].alias("grid_longitude"), d.alias("distance_km"))
    best = F.array_min(F.transform("_grid", candidate))
    return j.select(*sensors.columns, best["grid_latitude"].alias("grid_latitude"),
                    best["grid_longitude"].alias("grid_longitude"), best["distance_km"].alias("distance_km"))


def flow_by_band_at_nearest(readings: DataFrame, nearest: DataFrame, hours: DataFrame) -> DataFrame:
    """Mean flow and count per rain band, each reading taking the weather of its sensor's
    nearest grid point at its hour ('unknown' without a point, a match or a value).

    Readings are reduced per (grid point, hour) before meeting the weather table."""
    sensor_point = nearest.select(F.col("sensor_id").alias("_sid"), "grid_latitude", "grid_longitude")
    r = readings.join(sensor_point, readings["sensor_id"] == sensor_point["_sid"], "left")
    t = r.groupBy("grid_latitude", "grid_longitude", floor_hour("ts").alias("_hour")).agg(
        F.sum("flow").alias("_s"), F.count(F.lit(1)).alias("_c"))
    w = hours.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("ts").alias("_wts"),
                     "precipitation")
    j = t.join(w, (t["grid_latitude"] == w["_lat"]) & (t["grid_longitude"] == w["_lon"])
               & (t["_hour"] == w["_wts"]), "left")
    return j.groupBy(rain_band("precipitation").alias("band")).agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def flow_by_asof_band(readings: DataFrame, point_hourly: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Mean flow per rain band of the forecast known at reading time, beside the means per band
    of the freshest forecast over the same readings: their gap is the forecast's bias in the
    weather effect. Readings without a known forecast form the band ``unknown`` and are left
    out of the freshest means."""
    known = flow_with_asof_forecast(readings, point_hourly).groupBy("ts", rain_band("precipitation").alias("known")).agg(
        F.sum("flow").alias("s"), F.count(F.lit(1)).alias("c"))
    fresh = city_hours.select(F.col("ts").alias("_wts"), F.col("precipitation").alias("_p"))
    both = known.join(fresh, floor_hour("ts") == F.col("_wts"), "left").select("known", rain_band("_p").alias("fresh"), "s", "c")
    sides = both.select(F.inline(F.array(
        F.struct(F.col("known").alias("band"), F.col("s").alias("s"), F.col("c").alias("c"), F.lit(None).cast("double").alias("fs"),
                 F.lit(None).cast("bigint").alias("fc")),
        F.struct(F.col("fresh").alias("band"), F.lit(None).cast("double").alias("s"), F.lit(None).cast("bigint").alias("c"),
                 F.when(F.col("known") != "unknown", F.col("s")).alias("fs"), F.when(F.col("known") != "unknown", F.col("c")).alias("fc")))))
    sums = sides.where(F.col("c").isNotNull() | F.col("fc").isNotNull()).groupBy("band").agg(
        *(F.sum(x).alias(x) for x in ("s", "c", "fs", "fc")))
    return sums.select("band", (F.col("s") / F.col("c")).alias("avg_flow"), F.coalesce("c", F.lit(0)).alias("n_readings"),
                       (F.col("fs") / F.col("fc")).alias("avg_flow_freshest"), F.coalesce("fc", F.lit(0)).alias("n_freshest"))
