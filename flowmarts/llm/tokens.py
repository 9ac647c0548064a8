"""Token files in training order.

Documents are tokenized, and those of one input partition are joined end to end and cut into
sequences of equal length. A keyed permutation gives each sequence its slot in the training order,
and each shard file holds one range of slots, every record of the same size. So a training job
reads files from front to back, and can resume at any step by computing one file name and one
offset.

The permutation is a Feistel network over the next power of four, walked until it lands inside
the range: it needs no table of slots, and any slot can be traced back to its sequence.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmarts.llm.common import saved, use_shared_folder
from flowmarts.session import work_dir

SEQUENCE_TOKENS = 2_048
SEQUENCES_PER_SHARD = 16_384
ROUNDS = 6
#: How the vocabulary files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ids repeat over long distances, which larger pages let the compression find.
PAGE_BYTES = 8 << 20
COLUMNS = ["part", "at", "n", "doc_ids", "tokens"]
#: The tokenizer's pattern runs out of stack on white space several times as long.
LONGEST_SPACE = 100_000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A byte-pair vocabulary file (``token in base 64``, ``rank`` per line); by default the
    multilingual one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces_of(text: str) -> Iterator[str]:
    """``text`` in pieces that a tokenizer can take. It stays whole unless it has more than
    ``LONGEST_SPACE`` white-space characters in a row; such a run is cut."""
    last = 0
    if len(text) > LONGEST_SPACE:
        for run in re.finditer(r"\s{2,}+", text):
            for cut in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE):
                yield text[last:cut]
                last = cut
    yield text[last:]


def slots_of(sequences: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``sequences`` in a keyed permutation of 0 to ``count`` - 1."""
    half = np.uint64(max(1, -(-(max(count, 2) - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, np.uint64)
    slots = sequences.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & low
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        slots[outside] = (left << half) | right
        outside = slots >= count
    return slots.astype(np.int64)


def slot_of(sequence: str, count: int, key: int) -> Column:
    """Column function for :func:`slots_of`."""
    @F.pandas_udf("long")
    def of(sequences: pd.Series) -> pd.Series:
        return pd.Series(slots_of(sequences.to_numpy(), count, key))

    return of(F.col(sequence))


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Tokenize and pack: rows ``(part, at, n, doc_ids, tokens)`` of one sequence each.

    ``tokens`` are ``SEQUENCE_TOKENS`` little-endian 16-bit ids; each document ends with the id
    after the last of the vocabulary. Null text counts as empty and gives the end mark alone.
    ``at`` counts the sequences of the input partition ``part``. Only its last one can have fewer
    than ``SEQUENCE_TOKENS`` tokens of its own (``n``); end marks fill it up.
    """
    end = max(ranks.values()) + 1
    if end >= 2**16:
        raise ValueError("the vocabulary needs more than 16 bits")
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        part, at = TaskContext.get().partitionId(), 0
        open_, n, members = [], 0, []

        def sequence() -> tuple:
            filler = np.full(SEQUENCE_TOKENS - n, end, "<u2")
            return part, at, n, members, np.concatenate([*open_, filler]).tobytes()

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*chain.from_iterable(map(encoding.encode_ordinary, pieces_of(text or ""))), end], "<u2")
                while len(ids):
                    piece, ids = ids[:SEQUENCE_TOKENS - n], ids[SEQUENCE_TOKENS - n:]
                    open_.append(piece)
                    members.append(None if pd.isna(doc_id) else int(doc_id))
                    n += len(piece)
                    if n == SEQUENCE_TOKENS:
                        rows.append(sequence())
                        open_, n, members, at = [], 0, [], at + 1
            yield pd.DataFrame(rows, columns=COLUMNS)
        if n:
            yield pd.DataFrame([sequence()], columns=COLUMNS)

    # Ids travel as text, since pandas turns whole numbers beside nulls into inexact ones.
    return docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        tokenize, "part int, at long, n int, doc_ids array<long>, tokens binary")


def with_slots(sequences: DataFrame, key: int) -> DataFrame:
    """``sequences`` with their ``slot`` in the training order and the ``shard`` that holds it."""
    sizes = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    # One small row per input partition, so sending it along spares a shuffle of all tokens.
    numbered = sequences.join(F.broadcast(bases), "part").withColumn("sequence", F.col("base") + F.col("at"))
    return numbered.withColumn("slot", slot_of("sequence", total, key)).withColumn(
        "shard", F.floor(F.col("slot") / SEQUENCES_PER_SHARD))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write ``path/shard=K/part-*``: one file per shard, its sequences in slot order.

    A record has ``SEQUENCE_TOKENS`` 16-bit ids and a line feed. Spark's own writer commits the
    files, so a repeated or lost task leaves neither gaps nor copies.
    """
    records = placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
    records.repartition("shard").sortWithinPartitions("shard", "slot").select("shard", "value").write.partitionBy(
        "shard").option("lineSep", "\n").text(path)


def read_shard(path: str, shard: int, spark: SparkSession) -> np.ndarray:
    """The token ids of one shard file, one row per slot."""
    content = spark.read.format("binaryFile").load(f"{path}/shard={shard}").select("content").first()[0]
    records = np.frombuffer(content, [("tokens", "<u2", SEQUENCE_TOKENS), ("end", "u1")])
    return records["tokens"]


def training_files(docs: DataFrame, path: str | None = None, vocabulary: str | None = None, key: int = 20_240) -> DataFrame:
    """Write all of ``docs`` as shards and return their table of contents.

    One row per slot: ``slot``, ``path`` of the shard, ``shard``, ``offset`` of the record in
    bytes, ``n_tokens`` before any filling, and ``doc_ids``, the documents in it in order. Files
    go to a new folder below the shared one unless ``path`` is given.
    """
    spark = docs.sparkSession
    use_shared_folder(spark)
    ranks = read_ranks(vocabulary)
    path = path or work_dir(spark, "token-shards")
    placed = with_slots(saved(token_sequences(docs, ranks), "tokens", level=7, page_bytes=PAGE_BYTES), key)
    write_shards(placed, path)
    offset = (F.col("slot") % SEQUENCES_PER_SHARD) * (2 * SEQUENCE_TOKENS + 1)
    return placed.select("slot", F.concat(F.lit(f"{path}/shard="), F.col("shard").cast("string")).alias("path"), "shard",
                         offset.alias("offset"), F.col("n").alias("n_tokens"), F.array_distinct("doc_ids").alias("doc_ids"))
