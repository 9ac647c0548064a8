"""Typing, cleaning, day filtering and de-duplication of traffic readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import day_of_week, hour_of_day, local_midnight, parse_instant

LINEAGE = ["batch_id", "fetched_at"]
DEDUPED_COLUMNS = ["sensor_id", "ts", "segment", "flow", "occupancy", "state", "location", "hour_of_day",
                   "day_of_week", *LINEAGE]

# Final tie-break between rows that agree on the de-duplication keys but not elsewhere
# (same batch, same flow): prefer a known occupancy, then the smallest text values, so
# the kept row never depends on task scheduling.
def tie_break() -> list:
    return [F.col("occupancy").desc_nulls_last(), F.col("state").asc_nulls_last(),
            F.col("segment").asc_nulls_last(), F.col("location.lon").asc_nulls_last(),
            F.col("location.lat").asc_nulls_last()]


def typed_readings(bronze: DataFrame, tz: str = CITY_TZ, lineage: bool = False,
                   strict: bool = False) -> DataFrame:
    """Project bronze records to the silver columns.

    Feed names are renamed (``iu_ac`` -> ``sensor_id`` ...), text is kept as landed, the
    time text becomes an instant (offset text is that instant, text without offset is
    wall-clock time in ``tz``; anything else null, or a failure when ``strict``), and the
    local hour and weekday (1 = Sunday) in ``tz`` are appended. ``lineage`` keeps
    ``batch_id`` and ``fetched_at``.
    """
    ts = parse_instant("t_1h", tz, strict=strict)
    typed = bronze.select(
        *([F.col(c) for c in LINEAGE] if lineage else []),
        F.col("iu_ac").alias("sensor_id"),
        F.col("libelle").alias("segment"),
        ts.alias("ts"),
        F.col("q").alias("flow"),
        F.col("k").alias("occupancy"),
        F.col("etat_trafic").alias("state"),
        F.col("geo_point_2d").alias("location"),
    )
    return typed.select(
        *typed.columns,
        hour_of_day("ts", tz).alias("hour_of_day"),
        day_of_week("ts", tz).alias("day_of_week"),
    )


def drop_missing_flow(readings: DataFrame) -> DataFrame:
    """Keep readings with a flow; zero, negative and other nulls stay."""
    return readings.where(F.col("flow").isNotNull())


def clean_readings(bronze: DataFrame, tz: str = CITY_TZ, lineage: bool = False,
                   strict: bool = False) -> DataFrame:
    """Silver readings: typed records with a non-null flow. Repeats are kept.

    The null-flow filter sits on the raw ``q`` column so it is pushed into the scan.
    """
    return typed_readings(bronze.where(F.col("q").isNotNull()), tz, lineage=lineage, strict=strict)


def filter_day(readings: DataFrame, day: dt.date | str, tz: str = CITY_TZ) -> DataFrame:
    """Readings of one local calendar day: local midnight of ``day`` <= ts < local midnight
    of the next day, each midnight converted on its own (clock-change days hold 23 or 25
    hours). Null times are left out."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = local_midnight(F.lit(day), tz)
    end = local_midnight(F.lit(day + dt.timedelta(days=1)), tz)
    return readings.where((F.col("ts") >= start) & (F.col("ts") < end))


def latest_version_first(columns: list[str] = DEDUPED_COLUMNS) -> list:
    """Order of the versions of one reading: the one to keep comes first. If only ``columns`` of it are
    used, the order ends with the last of them, as versions that are equal so far don't differ in any."""
    order = [F.col("fetched_at").desc(), F.col("flow").desc(), F.col("batch_id").asc(), *tie_break()]
    decides = ["fetched_at", "flow", "batch_id", "occupancy", "state", "segment", "location", "location"]
    return order[:max([1, *(n for n, c in enumerate(decides, 1) if c in columns)])]


def dedupe_readings(readings: DataFrame, columns: list[str] = DEDUPED_COLUMNS) -> DataFrame:
    """One reading per (sensor_id, ts): the most recently landed version.

    Input: clean readings with lineage. Rows with null sensor or time are left out. Ties go
    to the greatest ``fetched_at``, then the greatest flow, then the smallest ``batch_id``.
    All readings of a sensor meet in one partition, in order of time, and the first row of each instant
    is kept. A sensor has few readings an hour, so its rows fit a task. Beside each other, their labels
    take little room in the shuffle, and later steps by sensor or by its segment need hardly any of their
    own. No reading is sorted before the shuffle, as few are copies.

    Only ``columns`` are returned, with the values that they have among all columns. The fewer they are,
    the less is shuffled and sorted.
    """
    before = F.lag("ts").over(Window.partitionBy("sensor_id").orderBy("ts", *latest_version_first(columns)))
    # times are checked last, as an earlier filter would parse them once more
    return (readings.where(F.col("sensor_id").isNotNull() & F.col("flow").isNotNull())
            .withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("ts")) & F.col("ts").isNotNull())
            .select(*columns))


def limit_records(df: DataFrame, n: int, order: list) -> DataFrame:
    """First ``n`` rows in a declared order (a top-k, evaluated without a global sort)."""
    return df.orderBy(*order).limit(n)
