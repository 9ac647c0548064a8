"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. Here the
rows are range-partitioned on the sort key, numbered inside each partition, and each
partition's offset comes from a tiny table of per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id = partition id << 33 | position in partition


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    Ties are numbered in an arbitrary but complete way; pass a total order for a
    deterministic result.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
                             (F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_local"))
    # Range boundaries come from a sample, so the numbered rows are saved once (to the
    # shared checkpoint folder) and both uses below read the same numbering.
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1)
                    .cast("int").alias(name)))


def global_dense_rank(df: DataFrame, key: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Dense rank of ``key`` over the whole table: equal keys share a rank and the next
    distinct key gets the next integer. Null keys are ranked last. The table is saved first:
    computed twice, a mean of fractional values could differ in its last digit and find no rank."""
    df = df.checkpoint()
    order = [F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()]
    ranks = global_row_number(df.select(key).distinct(), order, name).withColumnRenamed(key, "_rkey")
    return df.join(ranks, df[key].eqNullSafe(ranks["_rkey"])).drop("_rkey")
