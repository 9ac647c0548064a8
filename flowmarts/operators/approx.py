"""Bounded-memory summaries and sampling: distinct counts, quantiles, heavy hitters and
stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import local_date


def approx_distinct_sensors_per_day(readings: DataFrame, tz: str = CITY_TZ, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per local day (relative standard
    deviation ``rsd``), plus the exact reading count."""
    r = readings.where(F.col("ts").isNotNull() & F.col("sensor_id").isNotNull())
    return r.groupBy(local_date("ts", tz).alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors"), F.count(F.lit(1)).alias("n_readings"))


def approx_flow_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate 50th, 90th and 99th percentiles of flow per segment (rank error
    about 1/accuracy of the group size), with the exact count."""
    q = F.percentile_approx("flow", [0.5, 0.9, 0.99], accuracy)
    out = readings.where(F.col("flow").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
    return out.select("segment", "n_readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitters(readings: DataFrame, col: str = "segment", support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Items holding at least ``support`` of all rows, found in one pass with bounded memory by
    Spark's frequent-items sketch of at most ``counters`` counters. A null item counts as one.
    ``share`` divides the estimated count by the exact number of rows."""
    item = F.coalesce(F.concat(F.lit("="), F.col(col).cast("string")), F.lit("-"))
    top = readings.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(1 / support) + 1}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    rows = top.select("n", F.inline("top"))
    name = F.when(F.col("item") != "-", F.substr("item", F.lit(2)))
    return rows.where(F.col("count") >= support * F.col("n")).select(
        name.alias(col), F.col("count").alias("approx_count"), (F.col("count") / F.col("n")).alias("share"))


def stratified_sample(readings: DataFrame, stratum: str = "segment", per_stratum: int = 1000,
                      seed: int = 42) -> DataFrame:
    """Keep each row independently with probability min(1, per_stratum / n) where n is its
    stratum's size (a null stratum is one stratum). The choice is a hash of the seed, the row's
    values and its number among equal rows, so it does not depend on how the table is stored."""
    sizes = readings.groupBy(F.col(stratum).alias("_st")).agg(F.count(F.lit(1)).alias("_n"))
    copies = readings.withColumn("_h", F.xxhash64(F.lit(seed), *readings.columns))
    copies = copies.withColumn("_copy", F.row_number().over(Window.partitionBy("_h").orderBy("_h")))
    j = copies.join(sizes, copies[stratum].eqNullSafe(sizes["_st"]))
    frac = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("_n"))
    draw = F.pmod(F.xxhash64("_h", "_copy"), F.lit(2**52)) / F.lit(float(2**52))
    return j.withColumn("fraction", frac).where(draw < F.col("fraction")).drop("_st", "_n", "_h", "_copy")
