"""Matching points in time to intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmarts.operators.sequences import DAY_US, running_sums, time_bucket


def match_intervals(points: DataFrame, ts: str, intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """Inner join of points to the intervals with ``lo <= ts <= hi`` (both inclusive).

    A null ``lo``/``hi`` means unbounded on that side. ``points`` should already be reduced to
    distinct time keys. Intervals are cut into UTC days and joined by day; open ends reach as far
    as the points do.
    """
    def day(c):
        return F.floor(F.unix_micros(c) / DAY_US)

    span = points.where(F.col(ts).isNotNull()).agg(day(F.min(ts)).alias("_d0"), day(F.max(ts)).alias("_d1"))
    first, last = F.greatest(day(F.col(lo)), F.col("_d0")), F.least(day(F.col(hi)), F.col("_d1"))
    days = F.when(first <= last, F.sequence(first, last))
    clipped = intervals.join(F.broadcast(span), F.lit(True)).withColumn("_bucket", F.explode(days)).drop("_d0", "_d1")
    inside = (F.col(lo).isNull() | (F.col(ts) >= F.col(lo))) & (F.col(hi).isNull() | (F.col(ts) <= F.col(hi)))
    return points.withColumn("_bucket", time_bucket(ts)).join(clipped, "_bucket").where(inside).drop("_bucket")


def count_intervals(points: DataFrame, ts: str, intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """``points`` with the number of intervals for which ``lo <= ts <= hi`` is true (``n_inside``)
    and null (``n_undecided``).

    Points and bounds are sorted together. The intervals around a point are then those started so
    far less those that ended before it, however many there are.
    """
    start, end, one, no = F.col(lo), F.col(hi), F.lit(1), F.lit(0)
    # An interval without an end is undecided from its start on; one without a start until its end.
    known = (start <= end).cast("int")

    def bound(at, rank, inside, undecided):
        return F.struct(at.alias(ts), F.lit(rank).alias("_rank"), F.coalesce(inside, no).alias("n_inside"),
                        undecided.cast("int").alias("n_undecided"))

    bounds = F.array(bound(start, 0, known, end.isNull()), bound(end, 2, -known, -start.isNull().cast("int")))
    events = intervals.select(F.inline(bounds)).where(F.col(ts).isNotNull())
    swept = running_sums(points.withColumns({"_rank": one, "n_inside": no, "n_undecided": no}).unionByName(events, allowMissingColumns=True),
                         [ts, "_rank"], ["n_inside", "n_undecided"], time_bucket(ts))
    total = intervals.select(F.count(one)).scalar()
    without_start = intervals.select(F.count_if(start.isNull())).scalar()
    return swept.where("_rank = 1").drop("_rank").withColumn(
        "n_undecided", F.when(F.col(ts).isNull(), total).otherwise(F.col("n_undecided") + without_start))
