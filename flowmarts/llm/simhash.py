"""Near-duplicate detection by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint is 64 bits; texts with few changes differ in few of them. The index sorts the
fingerprints by their rank in the Gray sequence, where neighbours differ in few bits, cuts the
order into ranges and describes each range by the bits that all its members share. A search
adds up the differences to those shared patterns on its way down and leaves a whole group as
soon as the sum passes the limit.

The upper level is spread over the cluster: ranges of equal size become nodes, a bounded table
of node patterns decides which nodes a fingerprint has to visit, and each node is searched in
its own task. A dense cluster of near copies is cut into many nodes like any other part of the
order, so it needs no special treatment.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.common import use_shared_folder
from flowmarts.operators.graph import connected_components

#: Distinct fingerprints per index node, and the fewest nodes an index is cut into.
ROWS_PER_NODE = 65_536
MIN_NODES = 128
#: Children of an inner index node.
FANOUT = 16
SEED = 42
_SHINGLES_AT_ONCE = 65_536
_QUERIES_AT_ONCE = 4_096


def simhash_bits(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned 64-bit number.

    Letters A-Z count as lower case. Every run of ``shingle_words`` words is hashed with XXH64;
    a text with fewer words is one shingle. A bit is set when over half of the hashes have it.
    A text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64, min(_SHINGLES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Column function: the SimHash fingerprint of a text as a (signed) long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        bits = np.fromiter((simhash_bits(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(bits.view(np.int64))

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the Gray sequence, as a long in the same order."""
    rank = code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-(2**63)))


class GrayIndex:
    """Hierarchical index over the sorted codes of one node.

    ``levels`` runs from the top down. Each entry of a level has the mask of the bits its
    members share beyond those its parent has compared already, and their pattern.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        every, some = [codes], [codes]
        while len(every[-1]) > FANOUT:
            starts = np.arange(0, len(every[-1]), FANOUT)
            every.append(np.bitwise_and.reduceat(every[-1], starts))
            some.append(np.bitwise_or.reduceat(some[-1], starts))
        shared = [~(a ^ o) for a, o in zip(every, some, strict=True)]
        self.levels = []
        for depth in range(len(every) - 1, -1, -1):
            mask = shared[depth]
            if depth + 1 < len(every):
                mask = mask & ~np.repeat(shared[depth + 1], FANOUT)[: len(mask)]
            self.levels.append((mask, every[depth]))

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in ``queries``, in ``codes``) of all pairs within ``max_bits``."""
        mask, pattern = self.levels[0]
        query = np.repeat(np.arange(len(queries)), len(mask))
        entry = np.tile(np.arange(len(mask)), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth, (mask, pattern) in enumerate(self.levels):
            if depth:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                entry = (entry[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = entry < len(mask)
                query, entry, apart = query[real], entry[real], apart[real]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[entry]) & mask[entry])
            near = apart <= max_bits
            query, entry, apart = query[near], entry[near], apart[near]
        return query, entry


def _roots(root: np.ndarray) -> np.ndarray:
    while True:
        up = root[root]
        if np.array_equal(up, root):
            return root
        root = up


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the groups of ``a`` and ``b`` pairwise; each group keeps its smallest position."""
    while True:
        ra, rb = root[a], root[b]
        open_ = ra != rb
        if not open_.any():
            return root
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        root = _roots(root)


def _search_node(max_bits: int):
    def search(visits: pd.DataFrame) -> pd.DataFrame:
        """Links inside one node as a forest: each code with the first code of its group, so
        that a dense cluster yields one row per code instead of all its pairs."""
        codes = visits["code"].to_numpy().view(np.uint64)
        own = visits["own"].to_numpy()
        codes, own = codes[np.argsort(visits["rank"].to_numpy())], own[np.argsort(visits["rank"].to_numpy())]
        members = np.flatnonzero(own)
        index = GrayIndex(codes[members])
        root = np.arange(len(codes))
        for start in range(0, len(codes), _QUERIES_AT_ONCE):
            query, entry = index.search(codes[start:start + _QUERIES_AT_ONCE], max_bits)
            root = _join(root, query + start, members[entry])
        linked = np.flatnonzero(root != np.arange(len(codes)))
        return pd.DataFrame({"src": codes[linked].view(np.int64), "dst": codes[root[linked]].view(np.int64)})

    return search


def near_code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct 64-bit ``code`` values within
    ``max_bits`` of each other, directly or through others; at most one per visited node."""
    nodes = max(MIN_NODES, -(-codes.count() // ROWS_PER_NODE))
    placed = (codes.select("code", gray_rank(F.col("code")).alias("rank"))
              .repartitionByRange(nodes, "rank")
              .withColumn("home", F.spark_partition_id()).checkpoint())
    every, some = F.bit_and("code"), F.bit_or("code")
    # One row per node: bounded by the number of nodes, a few bytes for 65,536 fingerprints.
    patterns = placed.groupBy(F.col("home").alias("node")).agg(
        F.bitwise_not(every.bitwiseXOR(some)).alias("mask"), every.alias("pattern"))
    apart = F.bit_count((F.col("code").bitwiseXOR(F.col("pattern"))).bitwiseAND(F.col("mask")))
    # Of two nodes that may hold a pair, only one is visited: which one alternates, so that
    # visits spread evenly over the nodes.
    ahead = F.when((F.col("home") + F.col("node")) % 2 == 0, F.col("node") >= F.col("home")).otherwise(
        F.col("node") < F.col("home"))
    visits = placed.join(F.broadcast(patterns), ahead & (apart <= max_bits)).select(
        "node", "code", "rank", (F.col("home") == F.col("node")).alias("own"))
    return visits.groupBy("node").applyInPandas(_search_node(max_bits), "src long, dst long")


def near_duplicate_groups(fingerprints: DataFrame, id_col: str = "doc_id", code_col: str = "fingerprint",
                          max_bits: int = 2) -> DataFrame:
    """Every row of ``fingerprints`` with ``component_id``: the smallest id among all rows whose
    fingerprints are connected to its own by steps of at most ``max_bits`` differing bits.

    Equal fingerprints are reduced to one before the search, so exact copies cost nothing.
    Null ids take part in links but are never a component id unless the whole component has
    none. Repeated rows stay. The input should be a saved table: it is read more than once.
    """
    use_shared_folder(fingerprints.sparkSession)
    first = fingerprints.groupBy(F.col(code_col).alias("code")).agg(F.min(id_col).alias("first_id")).checkpoint()
    linked = connected_components(near_code_links(first.select("code"), max_bits).checkpoint())
    grouped = first.join(linked.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("comp", "code").alias("comp"))
    least = grouped.groupBy("comp").agg(F.min("first_id").alias("component_id"))
    of_code = grouped.join(least, "comp").select(F.col("code").alias(code_col), "component_id")
    return fingerprints.join(of_code, code_col)


def keep_one_per_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id (null
    ids last), then the smallest text hash. All columns stay as they are; of rows repeated with
    the same id and text one stays.
    """
    use_shared_folder(docs.sparkSession)
    text_hash = F.xxhash64(F.col(text_col))
    marks = docs.select(F.col(id_col).alias("id"), text_hash.alias("hash"),
                        fingerprint(text_col, shingle_words).alias("fingerprint")).checkpoint()
    grouped = near_duplicate_groups(marks, "id", max_bits=max_bits)
    # Groups whose ids are all null have no component id, and are told apart by fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    rows = grouped.groupBy(*(c.alias(f"g{i}") for i, c in enumerate(group)), "id", "hash").agg(
        F.count(F.lit(1)).alias("n"))
    best = rows.groupBy("g0", "g1").agg(F.min(F.struct(F.col("id").isNull(), "id", "hash")).alias("best"))
    same = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("hash") == F.col("best.hash"))
    judged = rows.join(best, rows["g0"].eqNullSafe(best["g0"]) & rows["g1"].eqNullSafe(best["g1"])).select(
        "id", "hash", same.alias("stays"), "n").checkpoint()

    def matches(keys: DataFrame):
        return docs[id_col].eqNullSafe(keys["id"]) & (text_hash == keys["hash"])

    gone = judged.where(~F.col("stays") | (F.col("n") > 1)).select("id", "hash")
    repeated = judged.where(F.col("stays") & (F.col("n") > 1)).select("id", "hash")
    once = docs.join(gone, matches(gone), "left_anti")
    return once.unionByName(docs.join(repeated, matches(repeated), "left_semi").dropDuplicates([id_col, text_col]))


def documents_with_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per document."""
    use_shared_folder(docs.sparkSession)
    marks = docs.select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    return near_duplicate_groups(marks).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
