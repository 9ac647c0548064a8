"""Numbered releases of the gold marts, with one fixed place where readers find the current one.

Every release has its own folders below the root, and counts only once its marker is written,
after all four marts. So the marts change over together, a failed refresh leaves the current
release as it was, and the releases before stay readable until someone deletes their folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts.plans.refresh import DEFAULT_DATABASE, MART_TABLES
from flowmarts.sources.sinks import point_table
from flowmarts.streaming.state import EpochTables

#: The columns that identify a row of each mart.
MART_KEYS = {
    "debit_horaire": ["segment", "hour_of_day"],
    "top_troncons": ["segment"],
    "trafic_vacances": ["in_period"],
    "trafic_meteo": ["temperature", "precipitation"],
}
MARKER = "release"


def current_release(spark: SparkSession, root: str) -> int | None:
    """Number of the current release, or None before the first one."""
    return max(EpochTables(spark, root).epochs(MARKER), default=None)


def read_release(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The marts of release ``number``, by default the current one."""
    if number is None:
        number = current_release(spark, root)
    if number is None:
        raise ValueError(f"no release at {root}")
    tables = EpochTables(spark, root)
    return {mart: spark.read.parquet(tables.path(mart, number)) for mart in MART_KEYS}


def release_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> int:
    """Write the marts as the next release, make it the current one and return its number."""
    tables = EpochTables(spark, root)
    number = (current_release(spark, root) or 0) + 1
    for mart in MART_KEYS:
        tables.write(mart, number, marts[mart])
    tables.write(MARKER, number, spark.range(1).select(F.lit(number).alias("number"), F.current_timestamp().alias("released_at")))
    return number


def publish_release(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> None:
    """Point the catalog tables ``database.gold_<mart>`` at the files of the current release."""
    number, tables = current_release(spark, root), EpochTables(spark, root)
    for mart, table in MART_TABLES.items():
        point_table(spark, database, table, tables.path(mart, number))


def _differs(now: Column, before: Column) -> Column:
    """True if the values differ, numbers by more than one part in a billion."""
    a, b = now.cast("double"), before.cast("double")
    return F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), now.isNull() != before.isNull())


def mart_changes(mart: str, now: DataFrame, before: DataFrame) -> DataFrame:
    """One row: rows of the mart now, and keys added, removed and changed since ``before``."""
    keys = MART_KEYS[mart]
    values = [c for c in now.columns if c not in keys]
    a = now.select(*keys, F.struct(F.lit(1).alias("there"), *values).alias("_now"))
    b = before.select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct(F.lit(1).alias("there"), *values).alias("_before"))
    same = F.lit(True)
    for k in keys:
        same = same & a[k].eqNullSafe(b[f"_{k}"])
    here, there = F.col("_now").isNotNull(), F.col("_before").isNotNull()
    changed = F.lit(False)
    for c in values:
        changed = changed | _differs(F.col(f"_now.{c}"), F.col(f"_before.{c}"))
    return a.join(b, same, "full").agg(
        F.lit(mart).alias("mart"), F.count(F.when(here, 1)).alias("n_rows"), F.count(F.when(here & ~there, 1)).alias("n_added"),
        F.count(F.when(~here & there, 1)).alias("n_removed"), F.count(F.when(here & there & changed, 1)).alias("n_changed"))


def release_changes(spark: SparkSession, root: str, number: int, before: int) -> DataFrame:
    """What changed in each mart from release ``before`` to release ``number``."""
    new, old = read_release(spark, root, number), read_release(spark, root, before)
    first, *rest = (mart_changes(mart, new[mart], old[mart]) for mart in MART_KEYS)
    for changes in rest:
        first = first.unionByName(changes)
    return first
