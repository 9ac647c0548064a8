"""Keyed merge of landed batches into silver.

The table is Parquet partitioned by the local day of ``ts``. A merge reads only the
partitions of the days its batches touch (a semi-join on the partition column, which
Spark prunes at run time), keeps the latest row per (sensor_id, ts) under the
de-duplication rule (greatest fetched_at, then greatest flow, then smallest batch_id),
stages the merged days in a fresh folder and replaces exactly those day partitions with a
dynamic partition overwrite. Untouched days are neither read nor rewritten. A ledger
records the applied batches, and a merge skips those it lists, so re-applying a batch
touches no file. The result does not depend on how batches are grouped into runs.

Faulty batches can be withdrawn again. The table then holds what it would hold without them, and
later merges leave them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.functions.temporal import local_date
from flowmarts.operators.readings import DEDUPED_COLUMNS, dedupe_readings, latest_version_first
from flowmarts.sources.sinks import cluster_for_partitions


def _exists(spark: SparkSession, path: str) -> bool:
    """The table folder exists (it is created by the first merge's write)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged table, or None before the first merge."""
    path = f"{root}/table"
    if not _exists(spark, path):
        return None
    # a day emptied by a withdrawal keeps one row without a sensor
    return spark.read.parquet(path).select(*DEDUPED_COLUMNS).where(F.col("sensor_id").isNotNull())


def _staged(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """``days`` written to a fresh folder and read back, so the table can be read while they are made."""
    stage = f"{root}/staging/{uuid.uuid4().hex[:12]}"
    days.write.partitionBy("day").parquet(stage)
    return spark.read.schema(days.schema).parquet(stage)


def _replace_days(spark: SparkSession, root: str, days: DataFrame) -> None:
    """Replace exactly the days that occur in ``days``."""
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/table"))


def without_withdrawn(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` without those of batches withdrawn from the table."""
    path = f"{root}/withdrawn"
    return rows.join(spark.read.parquet(path), "batch_id", "left_anti") if _exists(spark, path) else rows


def versions_of(landed: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows of ``landed`` with the sensor and time of one of ``readings``. As sensors report by the hour,
    the times are few, and rows with other times are left out before any shuffle."""
    return (landed.join(F.broadcast(readings.select("ts").distinct()), "ts", "left_semi")
            .join(readings, ["sensor_id", "ts"], "left_semi"))


def withdraw_batches(spark: SparkSession, root: str, landed: DataFrame, batches: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Take ``batches`` (their ``batch_id``) out of the table and bring back the versions they replaced.

    ``landed`` holds the clean readings of all landed batches, with lineage. Only days with readings
    to withdraw are rewritten. Returns one row per such reading: its flow and batch before and after,
    and ``outcome``, which is ``restored``, or ``removed`` when no other batch has it. The batches are
    recorded first and the readings are found in the table itself, so a withdrawal that was broken off
    is finished by repeating it, and repeating a finished one changes nothing.
    """
    (without_withdrawn(spark, root, batches.select("batch_id").where("batch_id IS NOT NULL").distinct())
     .write.mode("append").parquet(f"{root}/withdrawn"))
    withdrawn, key = spark.read.parquet(f"{root}/withdrawn"), ["sensor_id", "ts"]
    table = spark.read.parquet(f"{root}/table")
    old = table.join(withdrawn, "batch_id", "left_semi").select(
        *key, "day", F.col("flow").alias("old_flow"), F.col("batch_id").alias("old_batch_id"))
    rest = dedupe_readings(versions_of(without_withdrawn(spark, root, landed), old))
    report = f"{root}/withdrawals/{uuid.uuid4().hex[:12]}"
    old.join(rest.select(*key, F.struct(*DEDUPED_COLUMNS).alias("new")), key, "left").write.parquet(report)
    changed = spark.read.parquet(report)
    if not changed.isEmpty():
        days = changed.select("day").distinct()
        rows = (table.join(days, "day", "left_semi").join(withdrawn, "batch_id", "left_anti").select(*DEDUPED_COLUMNS, "day")
                .unionByName(changed.where("new IS NOT NULL").select("new.*", "day")))
        rows = _staged(spark, root, cluster_for_partitions(rows, ["day"], key))
        # only days that occur are replaced, so an emptied one gets a row without a sensor
        emptied = days.join(rows.select("day").distinct(), "day", "left_anti")
        _replace_days(spark, root, rows.unionByName(emptied, allowMissingColumns=True))
    return changed.select(*key, "old_flow", "old_batch_id", F.col("new.flow").alias("new_flow"),
                          F.col("new.batch_id").alias("new_batch_id"),
                          F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("outcome"))


def latest_by_day(rows: DataFrame, tz: str, n_rows: int | None = None) -> DataFrame:
    """The latest version of each reading and its local ``day``, in the order in which days are written.

    Rows are put in that order first, which brings the versions of a reading together as well, so they
    are shuffled once for both. ``n_rows``, their number, keeps the sort in memory."""
    key = ["day", "sensor_id", "ts"]
    ordered = cluster_for_partitions(rows.withColumn("day", local_date("ts", tz)), ["day"], key[1:], n_rows)
    before = F.lag(F.lit(True)).over(Window.partitionBy(*key).orderBy(*latest_version_first()))
    return ordered.withColumn("_before", before).where("_before IS NULL").select(*DEDUPED_COLUMNS, "day")


def merge_batches(spark: SparkSession, root: str, incoming: DataFrame, tz: str = CITY_TZ) -> None:
    """Merge clean readings with lineage (``batch_id``, ``fetched_at``) into the table."""
    table, ledger, batch = f"{root}/table", f"{root}/ledger", ["batch_id", "fetched_at"]
    if _exists(spark, ledger):
        incoming = incoming.join(spark.read.parquet(ledger), batch, "left_anti")
    incoming = without_withdrawn(spark, root, incoming)
    batches = incoming.groupBy(*batch).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_rows = batches.agg(F.sum("n")).first()[0]
    if not n_rows:
        return
    rows = incoming.select(*DEDUPED_COLUMNS).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("flow").isNotNull())
    touched = rows.select(local_date("ts", tz).alias("day")).distinct()
    if _exists(spark, table):
        before = spark.read.parquet(table).join(touched, "day", "left_semi").select(*DEDUPED_COLUMNS)
        rows, n_rows = before.unionByName(rows), n_rows + before.count()
        # staged, as the days to replace are read here
        _replace_days(spark, root, _staged(spark, root, latest_by_day(rows, tz, n_rows)))
    else:
        _replace_days(spark, root, latest_by_day(rows, tz, n_rows))
    batches.select(*batch).write.mode("append").parquet(ledger)


def upsert_in_runs(spark: SparkSession, clean: DataFrame, root: str, tz: str = CITY_TZ) -> DataFrame:
    """Apply all batches in two runs split at the median landing time; returns the final table."""
    # one number: the landing time that splits the batches into two runs
    cut = clean.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = clean.where(F.unix_micros("fetched_at") <= cut)
    late = clean.where(F.unix_micros("fetched_at") > cut)
    merge_batches(spark, root, early, tz)
    merge_batches(spark, root, late, tz)
    return current(spark, root)
