"""Blocked scans and interval counts against a brute-force Python scan, with made-up rows over many
buckets."""

import random

from pyspark.sql import functions as F

from flowmarts.operators.joins import count_intervals, match_intervals
from flowmarts.operators.sequences import exclusive_prefix_max, running_sums
from flowmarts.operators.ranking import global_dense_rank, global_row_number


def _data(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = [(f"s{rnd.randint(0, 3)}", i * 7 + rnd.randint(0, 5), float(rnd.randint(0, 3))) for i in range(n)]
    rows.append(("s9", 5, None))  # a key with one row and a null value
    return rows, spark.createDataFrame(rows, "k string, t long, v double")


def test_running_sums(spark):
    rows, df = _data(spark)
    got = running_sums(df.withColumn("w", F.lit(1)), ["t", "k"], ["v", "w"], F.floor(F.col("t") / 50)).collect()
    assert len(got) == len(rows)
    total = count = 0
    for row, (k, t, v) in zip(sorted(got, key=lambda x: (x.t, x.k)), sorted(rows, key=lambda x: (x[1], x[0])), strict=True):
        total, count = total + (v or 0), count + 1
        assert tuple(row) == (k, t, total, count)


def test_intervals_around_a_point_match_all_pairs(spark):
    # Made-up intervals: open, reversed, empty, repeated and long ones; points on their bounds.
    rnd = random.Random(1)
    hours = [None, *range(0, 90 * 24, 12)]
    bounds = [(rnd.choice(hours), rnd.choice(hours)) for _ in range(300)] + [(24, 24), (24, 24), (None, None)]
    points = [None, *range(-5, 91 * 24, 3)]

    def at(column):
        return F.timestamp_seconds(F.col(column) * 3600)

    intervals = spark.createDataFrame(bounds, "a int, b int").select(at("a").alias("lo"), at("b").alias("hi"))
    df = spark.createDataFrame([(p,) for p in points], "p int").withColumn("ts", at("p"))
    counts = {r.p: (r.n_inside, r.n_undecided) for r in count_intervals(df, "ts", intervals, "lo", "hi").collect()}
    pairs = {(r.p, r.lo, r.hi) for r in match_intervals(df, "ts", intervals, "lo", "hi").collect()}
    met = {p: 0 for p in points}
    for p, _, _ in pairs:
        met[p] += 1
    for p in points:
        after = [None if p is None or a is None else a <= p for a, _ in bounds]
        before = [None if p is None or b is None else p <= b for _, b in bounds]
        flags = [False if False in pair else None if None in pair else True for pair in zip(after, before, strict=True)]
        assert counts[p] == (flags.count(True), flags.count(None))
        whole = {b for b, x, y in zip(bounds, after, before, strict=True) if p is not None and x is not False and y is not False}
        assert met[p] == len(whole)


def test_exclusive_prefix_max(spark):
    rows, df = _data(spark)
    got = {(x.k, x.t): x.m for x in exclusive_prefix_max(df.fillna(0.0), ["t", "k"], "v",
                                                         F.floor(F.col("t") / 37), "m").collect()}
    seq = sorted(((k, t, v or 0.0) for k, t, v in rows), key=lambda x: (x[1], x[0]))
    best = None
    for k, t, v in seq:
        assert got[(k, t)] == best
        best = v if best is None else max(best, v)


def test_global_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(300)], "i long, v double")
    rn = {x.i: x.n for x in global_row_number(df, [F.col("v").desc(), F.col("i")], "n", partitions=5).collect()}
    order = sorted(range(300), key=lambda i: (-(i % 17), i))
    assert [rn[i] for i in order] == list(range(1, 301))
    dr = {x.i: x.r for x in global_dense_rank(df, "v", name="r").collect()}
    assert all(dr[i] == 17 - (i % 17) for i in range(300))
