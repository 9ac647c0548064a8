"""School-holiday calendar: typed periods, zone filtering, day expansion, validation and
the flow-by-holiday marts.

Holiday attributes depend only on a reading's instant, so every mart first reduces the
readings to one row per distinct instant (flow sum and count, combined map-side), matches
those few keys to the periods, and only then returns to readings or totals. The work that
touches the calendar is bounded by the number of distinct instants, not by readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import DATE_ONLY, local_date, local_midnight, parse_bound
from flowmarts.operators.joins import count_intervals, match_intervals

CALENDAR_COLUMNS = ["description", "population", "start_date", "end_date", "location", "zones", "annee_scolaire"]


def filter_zone(calendar: DataFrame, zone: str = "Zone C") -> DataFrame:
    """Rows whose ``zones``, outer blanks removed, equals ``zone`` ignoring case."""
    return calendar.where(F.lower(F.trim("zones")) == zone.strip().lower())


def project_periods(calendar: DataFrame, tz: str = CITY_TZ, wall_clock: bool = True) -> DataFrame:
    """Typed bounds: ``period`` (description), ``starts_at``, ``ends_at``."""
    return calendar.select(F.col("description").alias("period"),
                           parse_bound("start_date", tz, wall_clock).alias("starts_at"),
                           parse_bound("end_date", tz, wall_clock).alias("ends_at"))


def zone_periods(calendar: DataFrame, zone: str = "Zone C", tz: str = CITY_TZ) -> DataFrame:
    """Typed periods of one zone; every row counts, copies included."""
    return project_periods(filter_zone(calendar, zone), tz)


def limit_calendar(calendar: DataFrame, zone: str = "Zone C", limit: int = 100) -> DataFrame:
    """The zone's rows, at most ``limit`` of them in a fixed order (bounds, then the other
    text columns, nulls last), all seven columns unchanged."""
    order = [F.col(c).asc_nulls_last() for c in
             ["start_date", "end_date", "location", "description", "population", "zones", "annee_scolaire"]]
    return filter_zone(calendar, zone).orderBy(*order).limit(limit).select(*CALENDAR_COLUMNS)


def holiday_periods_clean(calendar: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """One row per distinct (zone_name, description, population, starts_at, ends_at) with
    the number of source rows and of distinct academies listing it."""
    typed = calendar.select(F.initcap(F.trim("zones")).alias("zone_name"), "description", "population",
                            parse_bound("start_date", tz, wall_clock=False).alias("starts_at"),
                            parse_bound("end_date", tz, wall_clock=False).alias("ends_at"), "location")
    return typed.groupBy("zone_name", "description", "population", "starts_at", "ends_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("location").alias("n_locations"))


def holiday_days(periods_clean: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Local dates that are holidays per zone: some period of the zone has
    ``starts_at <= local midnight of d < ends_at``. Lists the covering descriptions."""
    p = periods_clean.where(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull()
                            & (F.col("starts_at") < F.col("ends_at")))
    days = p.select("zone_name", "description", "starts_at", "ends_at", F.explode(F.sequence(
        local_date("starts_at", tz), local_date("ends_at", tz))).alias("day"))
    midnight = local_midnight(F.col("day"), tz)
    days = days.where((F.col("starts_at") <= midnight) & (midnight < F.col("ends_at")))
    return days.groupBy("zone_name", "day").agg(F.array_sort(F.collect_set("description")).alias("periods"))


def calendar_anomalies(calendar: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """One row per (distinct calendar row, problem): invalid bounds, date-only bounds,
    reversed or empty periods and duplicated rows, with the row's multiplicity."""
    rows = calendar.groupBy(*CALENDAR_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    start = parse_bound("start_date", tz, wall_clock=False)
    end = parse_bound("end_date", tz, wall_clock=False)
    problems = F.array(
        F.when(start.isNull(), F.lit("start_invalid")),
        F.when(end.isNull(), F.lit("end_invalid")),
        F.when(F.col("start_date").rlike(DATE_ONLY) | F.col("end_date").rlike(DATE_ONLY), F.lit("date_only")),
        F.when(end < start, F.lit("reversed")),
        F.when(end == start, F.lit("zero_length")),
        F.when(F.col("n_rows") > 1, F.lit("duplicate")))
    return rows.select(*CALENDAR_COLUMNS, F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"),
                       "n_rows")


def instant_totals(readings: DataFrame) -> DataFrame:
    """Readings reduced to one row per distinct instant: flow sum and row count."""
    return readings.groupBy("ts").agg(F.sum("flow").alias("_s"), F.count(F.lit(1)).alias("_c"))


def flow_by_holiday(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean flow per value of ``start <= ts <= end`` over every (reading, period) pair, the
    flag being three-valued. A reading counts once per period, so holiday readings also
    weigh on ``false`` through the periods they are not in. No periods, no rows."""
    return flow_by_holiday_totals(instant_totals(readings), periods)


def flow_by_holiday_totals(totals: DataFrame, periods: DataFrame) -> DataFrame:
    """:func:`flow_by_holiday` from the readings' :func:`instant_totals`. Pairs are never
    materialised: each instant counts with the number of periods that give each flag."""
    counted = count_intervals(totals, "ts", periods.select("starts_at", "ends_at"), "starts_at", "ends_at")
    yes, unknown = F.col("n_inside"), F.col("n_undecided")
    times = {True: yes, False: periods.select(F.count(F.lit(1))).scalar() - yes - unknown, None: unknown}
    weighted = counted.select(F.inline(F.array(*[
        F.struct(F.lit(flag).cast("boolean").alias("in_period"), (F.col("_s") * n).alias("s"), (F.col("_c") * n).alias("c"))
        for flag, n in times.items()])))
    return (weighted.groupBy("in_period").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
            .where(F.col("c") > 0).select("in_period", (F.col("s") / F.col("c")).alias("avg_flow")))


def _flagged(instants: DataFrame, periods: DataFrame) -> DataFrame:
    """``instants`` with ``in_period``: true when some period with both bounds and ``start <= end``
    contains ``ts``, else false; null for a null ``ts``."""
    counted = count_intervals(instants, "ts", periods.select("starts_at", "ends_at"), "starts_at", "ends_at")
    flag = F.when(F.col("ts").isNotNull(), F.col("n_inside") > 0)
    return counted.withColumn("in_period", flag).drop("n_inside", "n_undecided")


def in_interval(ts: str, starts_at: str, ends_at: str) -> F.Column:
    """``starts_at <= ts <= ends_at``: null when undecided, false as soon as one bound says so."""
    return F.col(ts).between(F.col(starts_at), F.col(ends_at))


def instant_flags(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """``in_period`` of each distinct instant of ``readings``."""
    return _flagged(readings.select("ts").where(F.col("ts").isNotNull()).distinct(), periods)


def with_in_period(readings: DataFrame, periods: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Readings plus ``in_period`` (each reading counted once; null for a null time). The
    flag table has one row per distinct instant, so it is small (readings are hourly), and is joined
    back on ``ts`` without a shuffle of the readings.

    The instants come from ``times``, if given: rows with every ``ts`` of the readings that are
    cheaper to compute, such as the readings before de-duplication."""
    flags = instant_flags(readings if times is None else times, periods).withColumnRenamed("ts", "_fts")
    return readings.join(F.broadcast(flags), readings["ts"] == flags["_fts"], "left").drop("_fts")


def flow_by_holiday_once(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean flow and count of readings inside / outside the periods, each reading once."""
    return _flagged(instant_totals(readings), periods).groupBy("in_period").agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def flow_by_period(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean flow and count of the readings of each distinct period (description and
    bounds); a reading belongs to every period containing it."""
    totals = instant_totals(readings).where(F.col("ts").isNotNull())
    p = (periods.where(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull())
         .select("period", "starts_at", "ends_at").distinct())
    j = match_intervals(totals, "ts", p, "starts_at", "ends_at")
    return j.groupBy("period", "starts_at", "ends_at").agg(
        (F.sum("_s") / F.sum("_c")).alias("avg_flow"), F.sum("_c").alias("n_readings"))


def holiday_effect_by_segment(flagged: DataFrame) -> DataFrame:
    """Per segment: mean flow and count in holidays and outside, and their ratio."""
    r = flagged.where(F.col("ts").isNotNull())
    hol, oth = F.col("in_period"), ~F.col("in_period")
    out = r.groupBy("segment").agg(
        F.avg(F.when(hol, F.col("flow"))).alias("avg_flow_holiday"), F.count(F.when(hol, 1)).alias("n_holiday"),
        F.avg(F.when(oth, F.col("flow"))).alias("avg_flow_other"), F.count(F.when(oth, 1)).alias("n_other"))
    return out.withColumn("ratio", F.when(F.col("avg_flow_other") != 0,
                                          F.col("avg_flow_holiday") / F.col("avg_flow_other")))


def holiday_hourly_profile(flagged: DataFrame) -> DataFrame:
    """Hourly profile per segment split by the holiday flag."""
    return (flagged.where(F.col("ts").isNotNull()).groupBy("segment", "in_period", "hour_of_day")
            .agg(F.avg("flow").alias("avg_flow"), F.avg("occupancy").alias("avg_occupancy"),
                 F.count(F.lit(1)).alias("n_readings")))


def segment_holiday_weekday_profile(flagged: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Hourly profile per segment split by school holiday and by weekend, with the number of
    local days behind each value: the table for sizing traffic plans."""
    weekend = F.col("day_of_week").isin(1, 7)
    return flagged.groupBy("segment", "in_period", F.coalesce(weekend, F.lit(False)).alias("is_weekend"), "hour_of_day").agg(
        F.avg("flow").alias("avg_flow"), F.avg("occupancy").alias("avg_occupancy"),
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct(local_date("ts", tz)).alias("n_days"))
