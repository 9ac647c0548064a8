"""Connected components of an undirected edge list."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: So many nodes are linked up at a time in one task.
NODES_AT_ONCE = 500_000


def _star(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Every (node, other) edge with the smallest id next to or equal to ``node`` as ``m``."""
    least = edges.groupBy(node).agg(F.min(other).alias("m")).select(F.col(node), F.least(node, "m").alias("m"))
    return edges.join(least, node)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = _star(both, "src", "dst").where(F.col("dst") > F.col("src"))
    return linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    linked = _star(down, "src", "dst")
    moved = linked.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(linked.select("src", F.col("m").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, comp)`` for every node of ``edges(src, dst)``: ``comp`` is the smallest node id
    of its component. Self-loops are fine; edges with a null end are ignored.

    Alternates large-star and small-star steps, which rewire every node to the smallest id
    among its neighbours. The number of rounds grows with the logarithm of the longest chain
    and the edges never outgrow the input, so no limit on rounds is needed. Each round is a
    ``checkpoint()`` in the shared folder: the plan stays short and a lost executor costs no
    more than the current round.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    current = known.where(F.col("src") != F.col("dst")).distinct()
    state = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("src").alias("node"), F.col("dst").alias("comp"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("comp", "node").alias("comp"))


def _linked_up(edges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of a task's edges with the smallest node that these edges link it to."""
    above: dict = {}

    def top(node):
        root = node
        while above.setdefault(root, root) != root:
            root = above[root]
        while above[node] != root:
            above[node], node = root, above[node]
        return root

    for some in edges:
        for a, b in zip(some["src"].tolist(), some["dst"].tolist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) > NODES_AT_ONCE:
            yield pd.DataFrame({"node": list(above), "root": [top(n) for n in above]})
            above.clear()
    if above:
        yield pd.DataFrame({"node": list(above), "root": [top(n) for n in above]})


def clustered_components(edges: DataFrame, near: str) -> DataFrame:
    """Like :func:`connected_components`, for ``edges`` between ``long`` ids whose components mostly
    lie within one value of the column ``near``, such as a day.

    Edges of a value meet in one task, which links up their nodes. Only where a node was linked up in
    several tasks do the parts have to be joined, so the repeated steps see few edges.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    parts = known.repartition(near).select("src", "dst").mapInPandas(_linked_up, "node long, root long").checkpoint()
    least = parts.withColumn("least", F.min("root").over(Window.partitionBy("node")))
    joined = connected_components(least.where("root <> least").select(F.col("root").alias("src"), F.col("least").alias("dst")))
    roots = parts.groupBy("node").agg(F.min("root").alias("root"))
    return roots.join(joined.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("comp", "root").alias("comp"))
