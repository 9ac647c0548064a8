"""Finding benchmark items inside training documents.

An item of thirty words can hide in a document of thousands, where the two sets of shingles are
hardly similar. So items are partitioned by size, and for each size class a document is cut into
overlapping windows of twice that size: an item that is in the document lies whole in one of its
windows, and there the similarity is high. MinHash values of windows and items name candidates,
and counting the item's shingles that the whole document contains confirms or rejects them.

Documents are read once for each block of items and never shuffled. A block has a bounded number
of items, and its index is sent to the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Share of an item's shingles that a document must contain.
CONTAINED = 0.8
#: MinHash values per window. An item found whole shares each with its window with a chance of at
#: least 1/4, so it is missed once in 100,000 times; at a containment of 0.8 once in 4,000.
HASHES = 40
ITEMS_PER_BLOCK = 20_000
#: Shingles whose hashes are held at once; longer documents are handled piece by piece.
_AT_ONCE = 1 << 16
_HITS = "array<struct<item_id:bigint,containment:double>>"

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**63, HASHES, np.uint64) * 2 + 1
_OFFSETS = _random.integers(0, 2**63, HASHES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash per word; letters A-Z count as lower case."""
    return np.fromiter(map(xxhash.xxh64_intdigest, (text or b"").lower().split()), np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash per run of ``size`` words."""
    if len(words) < size:
        return words[:0]
    out = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += words[i: len(words) - size + 1 + i]
    return out * _MIX ^ (out >> np.uint64(31))


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (hash function by row) of the stretches beginning at ``starts``."""
    return np.minimum.reduceat(shingles[None, :] * _FACTORS[:, None] + _OFFSETS[:, None], starts, axis=1)


class SizeClass:
    """Items of up to ``most`` shingles, by their MinHash values."""

    def __init__(self, most: int, items: dict[int, np.ndarray]):
        self.most = most
        values = np.concatenate([_minima(shingles, np.zeros(1, int))[:, 0] for shingles in items.values()])
        order = np.argsort(values, kind="stable")
        self.values, self.items = values[order], np.repeat(list(items), HASHES)[order]

    def candidates(self, minima: np.ndarray) -> set[int]:
        """Items that share a MinHash value with a window of two neighbouring stretches."""
        windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
        place = np.minimum(np.searchsorted(self.values, windows), len(self.values) - 1)
        shared = np.unique(windows[self.values[place] == windows])
        first, last = (np.searchsorted(self.values, shared, side) for side in ("left", "right"))
        return {int(i) for a, b in zip(first, last, strict=True) for i in self.items[a:b]}


class ItemIndex:
    """The items of one block. Items without words are never found; items shorter than a
    shingle are compared as one shorter shingle."""

    def __init__(self, item_ids: list[int | None], texts: list[bytes | None]):
        self.ids = item_ids
        #: Shingle length -> position of the item -> its distinct shingles.
        self.shingles: dict[int, dict[int, np.ndarray]] = {}
        sizes: dict[tuple[int, int], dict[int, np.ndarray]] = {}
        for i, text in enumerate(texts):
            words = word_hashes(text)
            if length := min(SHINGLE_WORDS, len(words)):
                own = np.unique(shingle_hashes(words, length))
                self.shingles.setdefault(length, {})[i] = own
                sizes.setdefault((length, 1 << (len(words) - length).bit_length()), {})[i] = own
        self.classes = {length: [SizeClass(most, sizes[n, most]) for n, most in sorted(sizes) if n == length]
                        for length in self.shingles}

    def find(self, text: bytes | None) -> list[dict]:
        """Items contained in one text, with the share of their shingles that it has."""
        words, hits = word_hashes(text), []
        for length, classes in self.classes.items():
            shingles = shingle_hashes(words, length)
            found: set[int] = set()
            # Pieces overlap by the longest window, so no window is cut at a border.
            longest = 2 * classes[-1].most
            step = max(_AT_ONCE, longest)
            for at in range(0, len(shingles), step):
                piece, width = shingles[at: at + step + longest], classes[0].most
                minima = _minima(piece, np.arange(0, len(piece), width))
                for size_class in classes:
                    while width < size_class.most:
                        rest = minima[:, -1:] if minima.shape[1] % 2 else minima[:, :0]
                        minima = np.hstack([np.minimum(minima[:, :-1:2], minima[:, 1::2]), rest])
                        width *= 2
                    found |= size_class.candidates(minima)
            for i in sorted(found):
                share = float(np.isin(self.shingles[length][i], shingles).mean())
                if share >= CONTAINED:
                    hits.append({"item_id": self.ids[i], "containment": share})
        return hits


def _finder(index: Broadcast):
    @F.pandas_udf(_HITS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.find(t) for t in texts], dtype=object)

    return find


def contained_items(text: str | Column, items: DataFrame, item_id_col: str = "item_id", text_col: str = "text") -> Column:
    """Column function: the items that a text contains, as an array of (``item_id``,
    ``containment``). ``items`` is handled in blocks of about ``ITEMS_PER_BLOCK``, so it can
    have any size; null texts contain nothing."""
    value = (F.col(text) if isinstance(text, str) else text).cast("binary")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    spark, found = items.sparkSession, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_id_col, text_col), F.lit(blocks)) == block).select(
            F.col(item_id_col).cast("long"), F.col(text_col).cast("binary")).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows]))
        found.append(_finder(index)(value))
    return F.concat(*found)


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every benchmark item in a document."""
    hits = docs.select("doc_id", contained_items("text", items).alias("hits"))
    return hits.select("doc_id", F.inline("hits"))


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    return docs.where(F.size(contained_items(text_col, items)) == 0)
