"""Round trips for landing, sinks and the refresh jobs."""

import os

import pytest
from pyspark.sql import functions as F

from flowmarts import CITY_TZ
from flowmarts.operators.readings import dedupe_readings
from flowmarts.plans import inputs, jobs, refresh, upsert
from flowmarts.schemas import TRAFFIC_RESPONSES
from flowmarts.sources.sinks import append_json_batches, publish_tables


def test_run_all_stages_is_idempotent(spark, small, tmp_root):
    first = {r.dataset: r.n_rows for r in refresh.run_all_stages(spark, small, tmp_root).collect()}
    second = {r.dataset: r.n_rows for r in refresh.run_all_stages(spark, small, tmp_root).collect()}
    assert first == second
    assert first["silver"] == inputs.clean(spark, small).count()
    assert set(first) == {"silver", "debit_horaire", "top_troncons", "trafic_vacances", "trafic_meteo"}


def test_publish_tables(spark, small):
    out = {r.table_name: r.n_rows for r in jobs.publish_gold_tables(spark, small, "flowmarts_test").collect()}
    assert set(out) == {f"flowmarts_test.gold_{m}" for m in refresh.MART_TABLES}
    assert spark.table("flowmarts_test.gold_top_troncons").count() == out["flowmarts_test.gold_top_troncons"]


def test_partitioned_silver_rewrites_selected_days(spark, small, tmp_root):
    silver = inputs.clean(spark, small)
    path = f"{tmp_root}/by_day"
    total = refresh.silver_partitioned_by_day(silver, path)
    day = spark.read.parquet(path).where("day IS NOT NULL").select("day").first().day
    n_day = spark.read.parquet(path).where(F.col("day") == day).count()
    refresh.silver_partitioned_by_day(silver, path, days=[day])
    after = spark.read.parquet(path)
    assert after.count() == total and after.where(F.col("day") == day).count() == n_day


def test_upsert_equals_dedupe_and_reapply_is_noop(spark, small, tmp_root):
    clean = inputs.clean(spark, small, lineage=True)
    final = upsert.upsert_in_runs(spark, clean, tmp_root)
    want = dedupe_readings(clean)
    assert final.count() == want.count()
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    files = set(upsert.current(spark, tmp_root).inputFiles())
    upsert.merge_batches(spark, tmp_root, clean)
    assert set(upsert.current(spark, tmp_root).inputFiles()) == files


def test_published_tables_change_over_in_one_step(spark, tmp_root):
    publish_tables(spark, {"roads": spark.range(5)}, "replaced_test", location=tmp_root)
    reader = spark.table("replaced_test.gold_roads")
    publish_tables(spark, {"roads": spark.range(3)}, "replaced_test", location=tmp_root)
    assert spark.table("replaced_test.gold_roads").count() == 3
    assert reader.count() == 5  # a query begun before finds its files
    # Other columns, and files left by a catalog that is gone.
    publish_tables(spark, {"roads": spark.range(2).selectExpr("id AS road")}, "replaced_test", location=tmp_root)
    assert spark.table("replaced_test.gold_roads").columns == ["road"]
    spark.sql("DROP TABLE replaced_test.gold_roads")
    publish_tables(spark, {"roads": spark.range(4)}, "replaced_test", location=tmp_root)
    assert spark.table("replaced_test.gold_roads").count() == 4


def test_a_batch_lands_in_one_file(spark, tmp_root):
    records = spark.range(0, 100, numPartitions=4).selectExpr("concat('batch', id % 2) AS batch_id", "id AS q")
    assert append_json_batches(records, f"{tmp_root}/raw") == 100
    assert len(spark.read.json(f"{tmp_root}/raw").inputFiles()) == 2


def test_a_merge_shuffles_the_readings_once(spark, small):
    latest = upsert.latest_by_day(inputs.clean(spark, small, lineage=True), CITY_TZ)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_the_first_merge_writes_the_readings_once(spark, small, tmp_root):
    upsert.merge_batches(spark, tmp_root, inputs.clean(spark, small, lineage=True))
    assert not os.path.exists(f"{tmp_root.removeprefix('file:')}/staging")
