"""Aggregate marts over readings: profiles, rankings, daily and weekly series, exact
percentiles and deviations from a norm.

All groupings keep a null segment (or hour) as a group of its own and treat labels as
exact text. Means are over rows, never means of means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import local_date
from flowmarts.operators.ranking import global_dense_rank


def _profile_aggs():
    return [F.avg("flow").alias("avg_flow"), F.avg("occupancy").alias("avg_occupancy"),
            F.count(F.lit(1)).alias("n_readings")]


def hourly_profile(readings: DataFrame, sort: bool = True) -> DataFrame:
    """Mean flow, mean non-null occupancy and row count per (segment, local hour),
    pooled over all dates; sorted by segment then hour, nulls first."""
    out = readings.groupBy("segment", "hour_of_day").agg(*_profile_aggs())
    return out.orderBy(F.col("segment").asc_nulls_first(), F.col("hour_of_day").asc_nulls_first()) if sort else out


def segment_ranking(readings: DataFrame, sort: bool = True) -> DataFrame:
    """Every segment with its mean flow over all its rows, highest first; ties by segment
    ascending, nulls first. No limit."""
    out = readings.groupBy("segment").agg(F.avg("flow").alias("avg_flow"))
    return out.orderBy(F.col("avg_flow").desc(), F.col("segment").asc_nulls_first()) if sort else out


def segment_hour_totals(readings: DataFrame) -> DataFrame:
    """Readings reduced per segment and local hour to sums that can be added up: flow (``_s``) and
    rows (``_c``), occupancy (``_so``) and rows that have one (``_co``)."""
    return readings.groupBy("segment", "hour_of_day").agg(
        F.sum("flow").alias("_s"), F.count(F.lit(1)).alias("_c"), F.sum("occupancy").alias("_so"), F.count("occupancy").alias("_co"))


def profile_from_totals(totals: DataFrame) -> DataFrame:
    """:func:`hourly_profile` from the readings' :func:`segment_hour_totals`."""
    return totals.select("segment", "hour_of_day", (F.col("_s") / F.col("_c")).alias("avg_flow"),
                         F.when(F.col("_co") > 0, F.col("_so") / F.col("_co")).alias("avg_occupancy"),
                         F.col("_c").alias("n_readings")).orderBy(
        F.col("segment").asc_nulls_first(), F.col("hour_of_day").asc_nulls_first())


def ranking_from_totals(totals: DataFrame) -> DataFrame:
    """:func:`segment_ranking` from the readings' :func:`segment_hour_totals`."""
    return totals.groupBy("segment").agg((F.sum("_s") / F.sum("_c")).alias("avg_flow")).orderBy(
        F.col("avg_flow").desc(), F.col("segment").asc_nulls_first())


def top_segments(ranking: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` segments of the ranking order, numbered 1..k (a distributed top-k)."""
    top = ranking.orderBy(F.col("avg_flow").desc(), F.col("segment").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("avg_flow").desc(), F.col("segment").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "segment", "avg_flow")


def segment_rank_dense(ranking: DataFrame) -> DataFrame:
    """Ranking with a dense rank (equal means share a rank) and the number of segments."""
    ranked = global_dense_rank(ranking, "avg_flow", descending=True, name="flow_rank")
    n_segments = ranking.select(F.count(F.lit(1))).scalar()
    return ranked.select("segment", "avg_flow", "flow_rank", n_segments.alias("n_segments"))


def peak_hour_per_segment(profile: DataFrame) -> DataFrame:
    """Hour with the greatest mean flow per segment (ties: smallest hour)."""
    best = F.min_by(F.struct("hour_of_day", "avg_flow", "n_readings"),
                    F.struct(-F.col("avg_flow"), F.col("hour_of_day")))
    return (profile.where(F.col("hour_of_day").isNotNull()).groupBy("segment").agg(best.alias("b"))
            .select("segment", F.col("b.hour_of_day").alias("peak_hour"),
                    F.col("b.avg_flow").alias("peak_avg_flow"), F.col("b.n_readings").alias("peak_n_readings")))


HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def hourly_profile_wide(profile: DataFrame) -> DataFrame:
    """One row per segment with one mean-flow column per hour (h00..h23) and the total
    reading count. Pivot values are fixed, so no extra pass discovers them."""
    rows = profile.where(F.col("hour_of_day").isNotNull())
    wide = (rows.groupBy("segment").pivot("hour_of_day", list(range(24))).agg(F.first("avg_flow")))
    wide = wide.select("segment", *[F.col(str(h)).alias(HOUR_COLUMNS[h]) for h in range(24)])
    counts = rows.groupBy(F.col("segment").alias("_cseg")).agg(F.sum("n_readings").alias("n_readings"))
    return wide.join(counts, wide["segment"].eqNullSafe(counts["_cseg"])).drop("_cseg")


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Mean flow, mean non-null occupancy and count per (segment, weekday, hour)."""
    return readings.groupBy("segment", "day_of_week", "hour_of_day").agg(*_profile_aggs())


def daily_segment_flow(readings: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Daily volume per (segment, local date): rows, total, mean and max flow, sensors."""
    return (readings.withColumn("day", local_date("ts", tz)).groupBy("segment", "day").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("flow").alias("total_flow"),
        (F.sum("flow") / F.count(F.lit(1))).alias("avg_flow"), F.max("flow").alias("max_flow"),
        F.countDistinct("sensor_id").alias("n_sensors")))


def top_segments_per_day(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` segments with the greatest total flow per day (ties: segment, nulls first)."""
    w = Window.partitionBy("day").orderBy(F.col("total_flow").desc(), F.col("segment").asc_nulls_first())
    return (daily.select("day", F.row_number().over(w).alias("rank"), "segment", "total_flow")
            .where(F.col("rank") <= k))


def rolling_7day_segment_flow(daily: DataFrame) -> DataFrame:
    """Mean of ``total_flow`` over the segment's rows dated from day-6 to day (days without
    data are absent, not zero)."""
    day_num = F.datediff("day", F.lit("1970-01-01"))
    w = Window.partitionBy("segment").orderBy(day_num).rangeBetween(-6, 0)
    return daily.select("segment", "day", "total_flow", F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
                        F.avg("total_flow").over(w).alias("rolling_avg_flow"))


def week_over_week_change(daily: DataFrame) -> DataFrame:
    """Weekly (Monday-based) volume per segment and its change from the previous week."""
    weekly = (daily.withColumn("week_start", F.date_sub("day", (F.dayofweek("day") + 5) % 7))
              .groupBy("segment", "week_start").agg(F.sum("total_flow").alias("week_flow")))
    before = F.lag(F.struct("week_start", "week_flow")).over(Window.partitionBy("segment").orderBy("week_start"))
    compared = weekly.withColumn("_before", before).withColumn("prev_week_flow", F.when(
        F.col("_before.week_start") == F.date_sub("week_start", 7), F.col("_before.week_flow")))
    change = F.when(F.col("prev_week_flow") != 0,
                    100 * (F.col("week_flow") - F.col("prev_week_flow")) / F.col("prev_week_flow"))
    return compared.select("segment", "week_start", "week_flow", "prev_week_flow", change.alias("change_pct"))


def exact_percentiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles per group with linear interpolation at position (n-1)p.

    Works on the (group, value) histogram: counts are combined map-side, and the
    cumulative counts are a window over the group's *distinct* values, which sorts and
    spills like any window instead of holding the group's rows in an aggregate buffer.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    hist = hist.select(group, value, "_c",
                       F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                       F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    aggs = [F.first("_n").alias("n_readings")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        i = F.floor(pos)
        aggs += [F.min(F.when(F.col("_cum") > i, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > F.least(i + 1, F.col("_n") - 1), F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - i).alias(f"_{name}_f")]
    out = hist.groupBy(group).agg(*aggs)
    cols = [group, F.col("n_readings").cast("long").alias("n_readings")]
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo + f * (hi - lo)).alias(name))
    return out.select(*cols)


def segment_flow_median(readings: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of flow per segment."""
    return exact_percentiles(readings, "segment", "flow", {"median_flow": 0.5, "p90_flow": 0.9})


def occupancy_flow_curve(readings: DataFrame, width: float = 2.0) -> DataFrame:
    """Mean and max flow per occupancy bin of ``width`` percent (0..100 inclusive)."""
    occ = F.col("occupancy")
    return (readings.where(occ.isNotNull() & (occ >= 0) & (occ <= 100))
            .groupBy((F.lit(width) * F.floor(occ / width)).cast("double").alias("bin_start"))
            .agg(F.avg("flow").alias("avg_flow"), F.max("flow").alias("max_flow"),
                 F.count(F.lit(1)).alias("n_readings")))


def baseline_deviation(readings: DataFrame) -> DataFrame:
    """Each reading against its segment's mean flow for the same weekday and hour."""
    base = weekday_hour_profile(readings).select(
        F.col("segment").alias("b_segment"), F.col("day_of_week").alias("b_dow"),
        F.col("hour_of_day").alias("b_hour"), F.col("avg_flow").alias("baseline"))
    cond = (readings["segment"].eqNullSafe(base["b_segment"]) & readings["day_of_week"].eqNullSafe(base["b_dow"])
            & readings["hour_of_day"].eqNullSafe(base["b_hour"]))
    j = readings.join(base, cond, "left")
    return j.select("sensor_id", "ts", "segment", "flow", "baseline",
                    (F.col("flow") - F.col("baseline")).alias("deviation"),
                    F.when(F.col("baseline") != 0, F.col("flow") / F.col("baseline")).alias("ratio"))


def flow_outliers(readings: DataFrame, threshold: float = 4.0, min_rows: int = 10) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their
    (segment, weekday, hour) mean, in groups of at least ``min_rows`` rows."""
    keys = ["segment", "day_of_week", "hour_of_day"]
    # a sensor's readings of a group travel as one row, which names sensor and segment only once
    packed = readings.groupBy("sensor_id", *keys).agg(F.collect_list(F.struct("ts", "flow")).alias("_readings"))
    rows = packed.repartition(*keys).select("sensor_id", *keys, F.inline("_readings"))
    group = Window.partitionBy(*keys)
    measured = rows.select("sensor_id", "ts", "segment", "flow", F.avg("flow").over(group).alias("group_mean"),
                           F.stddev_pop("flow").over(group).alias("group_std"), F.count(F.lit(1)).over(group).alias("_n"))
    distance = F.col("flow") - F.col("group_mean")
    return (measured.where((F.col("_n") >= min_rows) & (F.col("group_std") > 0)
                           & (F.abs(distance) > threshold * F.col("group_std")))
            .select("sensor_id", "ts", "segment", "flow", "group_mean", "group_std", (distance / F.col("group_std")).alias("z")))


def hourly_profile_normalized(readings_with_key: DataFrame) -> DataFrame:
    """Hourly profile over the normalised label key (see ``with_label_key``)."""
    return readings_with_key.groupBy("segment_key", "hour_of_day").agg(*_profile_aggs())
