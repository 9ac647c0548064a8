"""What was known when: readings beside earlier ones that had landed by their time, and the
city's traffic from month to month over the same sensors and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import local_date

HOUR_US = 3_600_000_000
#: Earlier readings taken beside each one: column and distance in hours.
LAGS = {"flow_day_ago": 24, "flow_week_ago": 168}


def traffic_index(readings: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Monthly traffic against the month before, over what both months have.

    A slot is a sensor at one hour of one weekday, and its level is its mean flow in a month.
    ``ratio`` compares the levels of the ``n_slots`` slots that have readings in this month and in
    the last month before it with any readings, so a sensor that falls silent or is new changes
    nothing. ``index_value`` chains the ratios from 100 and stays null after a month that can't be
    compared. Takes one reading per sensor and instant.

    De-duplicated readings of a sensor are in one partition. There its slots are compared and added up
    by month, so only these few sums are saved and shuffled.
    """
    slot = ["sensor_id", "day_of_week", "hour_of_day"]
    levels = (readings.groupBy(*slot, F.trunc(local_date("ts", tz), "month").alias("month"))
              .agg(F.avg("flow").alias("level")))
    earlier = F.lag(F.struct("month", "level")).over(Window.partitionBy(*slot).orderBy("month"))
    sums = (levels.withColumn("earlier", earlier).groupBy("sensor_id", "month", F.col("earlier.month").alias("before"))
            .agg(F.count(F.lit(1)).alias("n_slots"), F.sum("level").alias("now"), F.sum("earlier.level").alias("then")).checkpoint())
    by_month = Window.orderBy("month")  # one row per month
    months = (sums.groupBy("month").agg(F.count_distinct("sensor_id").alias("n_sensors"))
              .withColumn("before", F.lag("month").over(by_month)))
    compared = sums.where("before IS NOT NULL").groupBy("month", "before").agg(
        *(F.sum(c).alias(c) for c in ("n_slots", "now", "then")))
    rows = months.join(compared, ["month", "before"], "left").select(
        "month", "before", "n_sensors", F.coalesce("n_slots", F.lit(0).cast("long")).alias("n_slots"),
        F.when(F.col("then") != 0, F.col("now") / F.col("then")).alias("ratio"))
    steps = F.collect_list(F.struct("before", "ratio")).over(by_month)
    chained = F.aggregate(steps, F.lit(100.0), lambda value, step: F.when(step["before"].isNull(), value).otherwise(value * step["ratio"]))
    return rows.select("month", "n_sensors", "n_slots", "ratio", chained.alias("index_value"))


def with_known_history(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """``readings`` plus earlier flows of the same sensor, as known at the reading's own time.

    ``last_ts`` and ``last_flow`` are those of the newest earlier reading, ``flow_day_ago`` and
    ``flow_week_ago`` those of exactly 24 and 168 hours before; null without one. ``versions`` are
    all landed versions of the readings, with ``fetched_at``. A version counts once it has landed,
    and of several landed ones the latest. ``readings`` hold one row per sensor and instant.

    A version becomes usable at the later of its landing and the moment after its own hour. In that
    order, the last reading is a running maximum over each sensor, and the flow of a day or a week ago
    one over the versions of that hour. All rows of a sensor meet once for this.
    """
    landed = versions.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("flow").isNotNull())
    asked = readings.select("sensor_id", F.unix_micros("ts").alias("at"), F.struct(*readings.columns).alias("row"))
    usable = landed.select("sensor_id", F.greatest(F.unix_micros("fetched_at"), F.unix_micros("ts") + 1).alias("at"),
                           F.struct("ts", "fetched_at", "flow").alias("known"))
    newest = F.max("known").over(Window.partitionBy("sensor_id").orderBy("at"))
    found = asked.unionByName(usable, allowMissingColumns=True).withColumn("newest", newest)
    latest = F.max(F.when(F.col("known.fetched_at").isNotNull(), F.struct("known.fetched_at", "known.flow")))
    for name, hours in LAGS.items():
        due = F.coalesce(F.unix_micros("known.ts") + hours * HOUR_US, F.unix_micros("row.ts"))
        found = found.withColumn("due", due).withColumn(
            name, latest.over(Window.partitionBy("sensor_id", "due").orderBy("at"))["flow"])
    return found.where("row IS NOT NULL").select(
        "row.*", F.col("newest.ts").alias("last_ts"), F.col("newest.flow").alias("last_flow"), *LAGS)


def forecast_training_table(readings: DataFrame, versions: DataFrame, forecasts: DataFrame, flags: DataFrame) -> DataFrame:
    """Each reading's ``flow`` beside only what was known at its time: earlier flows, the weather
    forecast and school holidays. ``forecasts`` and ``flags`` have one row per instant, so they are
    small: readings are hourly."""
    rows = with_known_history(readings.select("sensor_id", "ts", "hour_of_day", "day_of_week", "flow"), versions)
    return (rows.join(F.broadcast(forecasts.select("ts", "temperature", "precipitation")), "ts", "left")
            .join(F.broadcast(flags), "ts", "left")
            .select("sensor_id", "ts", "hour_of_day", "day_of_week", "flow", "last_ts", "last_flow", *LAGS,
                    "temperature", "precipitation", "in_period"))
