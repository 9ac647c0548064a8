"""Ordered scans over a whole table that never put all of it into one task.

Rows are windowed per bucket (a UTC day of the time column), and one window over the small table
of bucket summaries carries the result from bucket to bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def time_bucket(ts: str) -> Column:
    """UTC day of an instant, as a number."""
    return F.floor(F.unix_micros(F.col(ts)) / DAY_US)


def running_sums(df: DataFrame, order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows up to this one in ``order``.

    ``bucket`` must be non-decreasing along ``order``.
    """
    b = df.withColumn("_b", bucket)
    upto = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_bb").rowsBetween(Window.unboundedPreceding, -1)
    blocks = b.groupBy(F.col("_b").alias("_bb")).agg(*[F.sum(v).alias(v) for v in values])
    carried = blocks.select("_bb", *[F.sum(v).over(before).alias(f"_carry_{v}") for v in values])
    local = b.withColumns({v: F.sum(v).over(upto) for v in values})
    joined = local.join(carried, F.col("_b").eqNullSafe(F.col("_bb")))
    return joined.withColumns({v: F.coalesce(f"_carry_{v}", F.lit(0)) + F.coalesce(v, F.lit(0)) for v in values}).select(df.columns)


def exclusive_prefix_max(df: DataFrame, order: list[str], value: str, bucket: Column,
                         name: str = "prefix_max") -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly before each row in the
    total order ``order`` (null for the first row).

    ``bucket`` must be non-decreasing along ``order`` (e.g. the day of the leading time
    column). A window per bucket gives the running maximum inside it and a window over
    the small table of bucket maxima gives what precedes each bucket.
    """
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_in", F.max(value).over(w))
    blocks = b.groupBy(F.col("_b").alias("_bb")).agg(F.max(value).alias("_bm"))
    before = blocks.select("_bb", F.max("_bm").over(
        Window.orderBy("_bb").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    j = local.join(before, local["_b"] == before["_bb"], "left")
    return j.select(*df.columns, F.greatest("_in", "_carry").alias(name))
