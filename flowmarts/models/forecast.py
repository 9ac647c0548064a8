"""Hourly flow forecast from calendar, holiday and weather features.

The base of a forecast is the median flow of the same segment, weekday and hour in the training
period (or of a wider group where there is none): medians are not dragged by corrupt counts, so
no reading has to be left out. A factor per hour, holiday flag and wet flag, the median ratio of
flow to base over all segments, adds what the holiday and the rain change. The fitted tables are
saved as Parquet and applied with equi-joins.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEVELS = [["segment", "day_of_week", "hour_of_day"], ["segment", "hour_of_day"], ["segment"], []]
FACTOR_KEYS = ["hour_of_day", "in_period", "is_wet"]


def features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_wet", F.coalesce(F.col("precipitation") > 0, F.lit(False))).withColumn(
        "in_period", F.coalesce(F.col("in_period"), F.lit(False)))


def _with_value(rows: DataFrame, table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with the learned ``value`` of their group (null keys match)."""
    learned = table.select(*(F.col(k).alias(f"_{k}") for k in keys), value)
    same = reduce(and_, (rows[k].eqNullSafe(learned[f"_{k}"]) for k in keys), F.lit(True))
    return rows.join(learned, same, "left").drop(*(f"_{k}" for k in keys))


def _with_base(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    for i, keys in enumerate(LEVELS):
        rows = _with_value(rows, spark.read.parquet(f"{path}/level={i}"), keys, f"m{i}")
    names = [f"m{i}" for i in range(len(LEVELS))]
    return rows.withColumn("_base", F.coalesce(*names)).drop(*names)


def fit(train: DataFrame, path: str, target: str = "flow") -> None:
    """Learn and save the medians and factors under ``path``."""
    rows = features(train)
    for i, keys in enumerate(LEVELS):
        rows.groupBy(*keys).agg(F.percentile_approx(target, 0.5, 10_000).alias(f"m{i}")).write.mode(
            "overwrite").parquet(f"{path}/level={i}")
    ratio = F.col(target) / F.when(F.col("_base") > 0, F.col("_base"))
    _with_base(train.sparkSession, path, rows).groupBy(*FACTOR_KEYS).agg(
        F.percentile_approx(ratio, 0.5, 10_000).alias("factor")).write.mode("overwrite").parquet(f"{path}/factors")


def predict(spark: SparkSession, path: str, rows: DataFrame, name: str = "predicted_flow") -> DataFrame:
    """Base of the most specific group known, times the factor of hour, holiday and rain."""
    based = _with_base(spark, path, features(rows))
    out = _with_value(based, spark.read.parquet(f"{path}/factors"), FACTOR_KEYS, "factor")
    return out.withColumn(name, F.col("_base") * F.coalesce("factor", F.lit(1.0))).drop("_base", "factor")


def baseline(train: DataFrame, test: DataFrame, target: str = "flow") -> DataFrame:
    """Reference predictor: train mean of the same (segment, weekday, hour), else the
    overall train mean."""
    keys = ["segment", "day_of_week", "hour_of_day"]
    means = train.groupBy(*[F.col(k).alias(f"_b_{k}") for k in keys]).agg(F.avg(target).alias("_bm"))
    overall = train.agg(F.avg(target).alias("_ball"))
    cond = None
    for k in keys:
        c = test[k].eqNullSafe(means[f"_b_{k}"])
        cond = c if cond is None else cond & c
    j = test.join(means, cond, "left").join(F.broadcast(overall), F.lit(True), "left")
    return j.withColumn("baseline_flow", F.coalesce("_bm", "_ball")).drop(*[f"_b_{k}" for k in keys], "_bm", "_ball")


def mean_absolute_error(df: DataFrame, actual: str, predicted: str) -> F.Column:
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))
