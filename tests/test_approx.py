"""Approximate summaries stay within their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from flowmarts.plans import jobs, inputs


def test_distinct_sensors(spark, medium):
    got = {r.day: (r.approx_sensors, r.n_readings) for r in jobs.approx_distinct_sensors_per_day(spark, medium).collect()}
    clean = inputs.clean(spark, medium).where("ts IS NOT NULL AND sensor_id IS NOT NULL")
    from flowmarts.functions.temporal import local_date
    exact = clean.groupBy(local_date("ts", "Europe/Paris").alias("day")).agg(
        F.countDistinct("sensor_id").alias("d"), F.count("*").alias("n")).collect()
    for r in exact:
        approx, n = got[r.day]
        assert n == r.n and abs(approx - r.d) <= max(1, 0.05 * r.d)


def test_quantiles_rank_error(spark, small):
    got = jobs.approx_flow_quantiles_per_segment(spark, small).collect()
    clean = inputs.clean(spark, small)
    flows = {}
    for r in clean.select("segment", "flow").collect():
        flows.setdefault(r.segment, []).append(r.flow)
    for r in got:
        xs = sorted(flows[r.segment])
        n = len(xs)
        assert r.n_readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_heavy_hitters(spark, medium):
    got = {r.segment: r.approx_count for r in jobs.approx_top_segments_by_volume(spark, medium).collect()}
    clean = inputs.clean(spark, medium)
    n = clean.count()
    exact = {r.segment: r["count"] for r in clean.groupBy("segment").count().collect()}
    for seg, c in exact.items():
        if c >= 0.01 * n:
            assert seg in got
        if c < 0.009 * n:
            assert seg not in got
    for seg, c in got.items():
        assert abs(c - exact[seg]) <= 0.001 * n


def test_stratified_sample(spark, small):
    a = jobs.sample_readings_by_segment(spark, small, seed=5)
    b = jobs.sample_readings_by_segment(spark, small, seed=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    sizes = {r.segment: r["count"] for r in inputs.clean(spark, small).groupBy("segment").count().collect()}
    for r in a.groupBy("segment").agg(F.count("*").alias("k"), F.first("fraction").alias("f")).collect():
        n = sizes[r.segment]
        mean = n * r.f
        sd = (n * r.f * (1 - r.f)) ** 0.5
        assert abs(r.k - mean) <= 4 * sd + 1e-9
