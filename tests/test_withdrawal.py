"""Withdrawing landed batches from the keyed silver table."""

from pyspark.sql import functions as F

from flowmarts.operators.readings import DEDUPED_COLUMNS, dedupe_readings
from flowmarts.plans import upsert


def landed(spark):
    """Made-up readings: a revision by the faulty batch ``bad``, and a day that only it has."""
    rows = [("a", "2024-05-01 08:00", 10.0, "one", 1), ("a", "2024-05-01 08:00", 99.0, "bad", 2), ("a", "2024-05-01 09:00", 98.0, "bad", 2),
            ("b", "2024-05-01 08:00", 20.0, "one", 1), ("b", "2024-05-03 08:00", 97.0, "bad", 2), ("c", "2024-05-04 08:00", 30.0, "two", 3)]
    df = spark.createDataFrame(rows, "sensor_id string, ts string, flow double, batch_id string, n int")
    return df.select(
        "sensor_id", F.col("ts").cast("timestamp").alias("ts"), F.lit("s").alias("segment"), "flow", F.lit(1.0).alias("occupancy"),
        F.lit("free").alias("state"), F.struct(F.lit(2.3).alias("lon"), F.lit(48.8).alias("lat")).alias("location"),
        F.lit(8).alias("hour_of_day"), F.lit(4).alias("day_of_week"), "batch_id", F.timestamp_seconds(F.col("n") + 1_720_000_000).alias("fetched_at"))


def test_only_readings_of_the_withdrawn_hours_are_shuffled(spark):
    rows = landed(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = upsert.versions_of(rows, rows.where("sensor_id = 'a' AND flow = 99").select("sensor_id", "ts"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("Exchange hashpartitioning(sensor_id") < plan.index("BroadcastHashJoin [ts")
    assert {(r.sensor_id, r.flow) for r in found.collect()} == {("a", 10.0), ("a", 99.0)}


def test_many_readings_are_merged_in_tasks_that_fit_memory(spark):
    ordered = upsert.latest_by_day(landed(spark), "UTC", n_rows=20_000_000)
    assert "rangepartitioning(day" in (plan := ordered._jdf.queryExecution().executedPlan().toString()) and ", 41)" in plan


def test_the_table_is_as_if_the_batches_had_never_come(spark, tmp_root):
    rows = landed(spark)
    upsert.merge_batches(spark, tmp_root, rows.where("batch_id <> 'two'"))
    bad = rows.select("batch_id").where("batch_id = 'bad'")
    changed = upsert.withdraw_batches(spark, tmp_root, rows, bad).collect()
    assert {(r.sensor_id, r.old_flow, r.new_flow, r.new_batch_id, r.outcome) for r in changed} == {
        ("a", 99.0, 10.0, "one", "restored"), ("a", 98.0, None, None, "removed"), ("b", 97.0, None, None, "removed")}
    assert upsert.withdraw_batches(spark, tmp_root, rows, bad).isEmpty()
    # A later merge offers the batch again, along with a new one.
    upsert.merge_batches(spark, tmp_root, rows)
    want = dedupe_readings(rows.where("batch_id <> 'bad'")).select(*DEDUPED_COLUMNS)
    assert sorted(upsert.current(spark, tmp_root).collect(), key=str) == sorted(want.collect(), key=str)
