"""Mixing sources to target weights.

Each source has a target number of words, so each of its documents should be taken
target / size times on average: a whole number of times plus a fractional probability. Pivotal
rounding settles the fractions. Two documents at a time trade words at random until one is
either in or out; the trade keeps their summed words, so the mix stays on target, and keeps each
document's own expectation. What is left of a bucket goes on to the next level, as in a
reduction tree, until one undecided document per source remains.

Only built-in column functions are used. No bucket holds more than about ``BUCKET`` documents,
however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmarts.llm.common import free_name, use_shared_folder

BUCKET = 64
#: No document is taken more often than this.
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``source``, ``n_docs``, ``source_size`` and ``target`` per source.

    Sources in code-point order, null last, weigh 1, 2, 3 and again 1, 2, 3. They share the sum
    of all sizes by weight, but a target stops at ``MAX_COPIES`` times its source's size; the
    excess is shared again. That is a common level per unit of weight, at which some sources are
    full: sources are sorted by the level that fills them, and each is full if the level that
    the remaining ones would share reaches its own. One row per source is all this handles.
    """
    sums = sized.groupBy(F.col(source_col).alias("source")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(size_col).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sums.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    full = F.col("source_size") * MAX_COPIES
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    every = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0))
    shared = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    fits = full > F.col("level") * F.col("weight")
    level = F.max(F.when(fits, F.col("level"))).over(every)
    return shared.select("source", "n_docs", "source_size",
                         F.when(fits, level * F.col("weight")).otherwise(full).cast("double").alias("target"))


def _trade(turn: int) -> Callable[[Column, Column], Column]:
    """The pivotal step of one level, between the undecided unit and the next one."""
    return lambda state, unit: _settle_one(state, unit, turn)


def _settle_one(state: Column, unit: Column, turn: int) -> Column:
    a, b = state["open"], unit
    room_a, held_a = a["words"] * (1 - a["p"]), a["words"] * a["p"]
    room_b, held_b = b["words"] * (1 - b["p"]), b["words"] * b["p"]
    to_a, to_b = F.least(room_a, held_b), F.least(room_b, held_a)
    chance = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(turn)), F.lit(2**52)) / F.lit(float(2**52))
    a_gains = chance * (to_a + to_b) < to_b

    def step(done: Column, taken: int, open_: Column, p: Column) -> Column:
        return F.struct(
            F.struct(open_["key"].alias("key"), open_["words"].alias("words"), p.alias("p")).alias("open"),
            F.concat(state["done"], F.array(F.struct(done["key"].alias("key"), F.lit(taken).alias("taken")))).alias("done"))

    return F.when(a_gains & (room_a <= held_b), step(a, 1, b, b["p"] - room_a / b["words"])).when(
        a_gains, step(b, 0, a, a["p"] + held_b / a["words"])).when(
        room_b <= held_a, step(b, 1, a, a["p"] - room_b / a["words"])).otherwise(
        step(a, 0, b, b["p"] + held_a / b["words"]))


def pivotal_rounding(units: DataFrame) -> DataFrame:
    """Settle ``units(source, key, words, p)``: ``(source, key, taken)`` with ``taken`` 0 or 1.

    ``p`` is the probability of being taken and ``words`` (over 0) what the unit then adds. The
    words taken from a source differ from the expected number by less than one unit. Keys are
    distinct within a source, and the outcome depends on them alone.
    """
    counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.max("n")).first()[0] or 0
    settled, turn = [], 0
    current = units.join(counts, units["source"].eqNullSafe(counts["source"])).select(units["*"], "n")
    while True:
        buckets = F.ceil(F.col("n") / BUCKET)
        none = F.array().cast("array<struct<key:bigint,taken:int>>")
        grouped = current.groupBy("source", buckets.alias("n"), F.pmod(F.xxhash64("key", F.lit(turn)), buckets).alias("b")).agg(
            F.sort_array(F.collect_list(F.struct("key", "words", "p"))).alias("units"))
        folded = grouped.select("source", "n", F.aggregate(
            F.slice("units", 2, F.greatest(F.size("units"), F.lit(1))),
            F.struct(F.get("units", F.lit(0)).alias("open"), none.alias("done")),
            _trade(turn)).alias("s")).checkpoint()
        settled.append(folded.select("source", F.explode("s.done").alias("d")).select("source", "d.key", "d.taken"))
        current = folded.select("source", "s.open.key", "s.open.words", "s.open.p", "n")
        most, turn = -(-most // BUCKET), turn + 1
        if most <= 1:
            break
    # The last open unit of a source goes the nearer way, which keeps the source closest to its target.
    out = current.select("source", "key", (F.col("p") >= 0.5).cast("int").alias("taken"))
    for part in settled:
        out = out.unionByName(part)
    return out


def copies_to_take(sized: DataFrame) -> DataFrame:
    """How often to take each document: ``sized(source, key, size)`` gives
    ``(source, key, copies, source_size, target)``.

    Rows that share source and key count as one unit and are taken equally often. Documents
    without words add nothing to a target and are taken once.
    """
    use_shared_folder(sized.sparkSession)
    targets = source_targets(sized).withColumnRenamed("source", "of").checkpoint()
    units = sized.groupBy("source", "key").agg(F.sum("size").cast("double").alias("words"))
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_COPIES)))
    rated = units.join(targets, units["source"].eqNullSafe(targets["of"])).select(
        "source", "key", "words", "source_size", "target",
        F.when(F.col("words") > 0, F.floor(rate)).otherwise(1).cast("int").alias("whole"),
        F.when(F.col("words") > 0, rate - F.floor(rate)).otherwise(0.0).alias("p")).checkpoint()
    rounded = pivotal_rounding(rated.where(F.col("p") > 0).select("source", "key", "words", "p")).select(
        F.col("source").alias("s"), F.col("key").alias("k"), "taken")
    same = rated["source"].eqNullSafe(rounded["s"]) & (rated["key"] == rounded["k"])
    return rated.join(rounded, same, "left").select(
        "source", "key", (F.col("whole") + F.coalesce("taken", F.lit(0))).alias("copies"), "source_size", "target")


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and
    ``taken``, the words that the mix takes from it with repeats counted."""
    use_shared_folder(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).withColumn(
        "key", F.xxhash64("doc_id", "size")).checkpoint()
    plan = copies_to_take(sized).withColumnsRenamed({"source": "s", "key": "k"})
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["s"]) & (sized["key"] == plan["k"]))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it (0 to 3 times)."""
    use_shared_folder(docs.sparkSession)
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    sized = keyed.select(F.col(source_col).alias("source"), F.col(key).alias("key"),
                         word_count(text_col).alias("size")).checkpoint()
    times, copy, free_key = (free_name(docs, x) for x in ("times", "copy", "taken_key"))
    plan = copies_to_take(sized).where(F.col("copies") > 0).groupBy(F.col("key").alias(free_key)).agg(
        F.max("copies").alias(times))
    taken = keyed.join(plan, keyed[key] == plan[free_key]).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns))
