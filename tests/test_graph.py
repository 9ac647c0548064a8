"""Connected components, reproducible sampling, frequent items and the interval flag."""

from pyspark.sql import functions as F
from flowmarts.operators import graph
from flowmarts.operators.approx import heavy_hitters, stratified_sample
from flowmarts.operators.graph import clustered_components, connected_components
from flowmarts.operators.periods import in_interval


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain)
    assert found.count() == 1001
    assert [r.comp for r in found.select("comp").distinct().collect()] == [0]


def test_separate_components_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (7, 7), (1, 2), (2, 1), (None, 4)], "src long, dst long")
    found = {r.node: r.comp for r in connected_components(edges).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 7: 7, 1: 1, 2: 1}
    assert connected_components(edges.limit(0)).count() == 0


def test_components_across_clusters(spark):
    rows = [(n, n + 1, n // 50) for n in range(1000) if n % 200 != 199] + [(3000, 3000, 1), (None, 5, 1), (2001, 2000, 7)]
    edges = spark.createDataFrame(rows, "src long, dst long, day long")
    found = {r.node: r.comp for r in clustered_components(edges, "day").collect()}
    assert found == {n: n // 200 * 200 for n in range(1000)} | {3000: 3000, 2001: 2000, 2000: 2000}
    assert clustered_components(edges.limit(0), "day").count() == 0


def test_only_parts_of_components_are_joined_in_rounds(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(graph, "connected_components", lambda edges: seen.append(edges.count()) or connected_components(edges))
    chain = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst", "id div 100 AS day")
    assert graph.clustered_components(chain, "day").select("comp").distinct().count() == 1
    assert seen[0] < 10


def test_sample_does_not_depend_on_the_layout(spark):
    rows = spark.range(20_000).select((F.col("id") % 7000).alias("a"), F.lit("x").alias("segment"))
    first, second = (stratified_sample(rows.repartition(n), per_stratum=500) for n in (3, 11))
    assert 350 < first.count() < 650
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_frequent_items_include_null(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 300, None).when(F.col("id") < 900, "busy").otherwise(
        F.col("id").cast("string")).alias("segment"))
    assert {(r.segment, r.approx_count) for r in heavy_hitters(rows).collect()} == {(None, 300), ("busy", 600)}


def test_interval_flag_has_three_values(spark):
    rows = spark.createDataFrame([(5, 1, 9), (5, 6, None), (5, 1, None), (None, 1, 9)], "ts int, a int, b int")
    assert [r[0] for r in rows.select(in_interval("ts", "a", "b")).collect()] == [True, False, None, None]
