"""Grouping spelling variants: rare words are led back to the frequent word one letter away.

Comparing all words with each other is out of the question. Instead each word's neighbourhood is
written out: every word that one deleted or replaced letter makes of it (inserting a letter is
deleting one, seen from the other word). Nearly all of these are no words at all, and a Bloom
filter over the vocabulary tells so without a shuffle. Only the few that pass are joined to the
vocabulary, which removes the filter's errors.

The filter has one shard per word length, and an edit only meets the shard of its own length. A
word sets bits in a single 64-bit block. Executors get the blocks in stretches of at most
``BLOCKS_AT_ONCE``, one after the other, so a vocabulary of any size needs the same memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.common import saved

#: Letters of a word once A-Z are in lower case.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A variant's correct form is at least so many times as frequent.
RATIO = 10

BITS_PER_WORD = 24
#: 64-bit blocks that are sent to the executors at once: 64 MB.
BLOCKS_AT_ONCE = 1 << 23
#: Blocks that one task fills.
_PAGE = 1 << 13
#: Words whose edits one task looks up.
_TASK_WORDS = 50_000
#: Letters of words that are looked at together.
_AT_ONCE = 1 << 17

_ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: words of at least ``min_length`` letters and their occurrences, if at
    least ``min_count``. Only A-Z are put in lower case. Null texts have no words."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or b"").lower().decode(errors="replace")))
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                  names=["word", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, one word per row."""
    return words.view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _code(letters: np.ndarray) -> np.ndarray:
    """A number with 64 random-looking bits for each letter."""
    code = (letters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(length - 1, _BASE)]).cumprod(dtype=np.uint64)


def _place_and_bits(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of a shard, and bits in it, of words with these polynomial sums."""
    h = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    bits = np.zeros_like(h)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


class Shards:
    """Where each word length has its blocks: ``start`` and number of ``blocks``."""

    def __init__(self, words_by_length: dict[int, int]):
        self.start, self.blocks, self.total = {}, {}, 0
        for length, words in sorted(words_by_length.items()):
            self.start[length], self.blocks[length] = self.total, words * BITS_PER_WORD // 64 + 64
            self.total += self.blocks[length]

    def find(self, length: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block among those of all shards, and bits in it."""
        place, bits = _place_and_bits(sums, self.blocks[length])
        return place.astype(np.int64) + self.start[length], bits


def _by_length(words: pd.Series) -> Iterator[np.ndarray]:
    """Words of one length at a time, in pieces of bounded size."""
    for length, same in words.groupby(words.str.len()):
        step = max(1, _AT_ONCE // length)
        for at in range(0, len(same), step):
            yield np.array(same.iloc[at:at + step].tolist(), f"<U{length}")


def _filled_pages(words: DataFrame, shards: Shards, first: int) -> np.ndarray:
    """The stretch of ``BLOCKS_AT_ONCE`` filter blocks that starts at ``first``."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same in _by_length(batch["word"]):
                letters = _letters(same)
                length = letters.shape[1]
                block, bits = shards.find(length, (_code(letters) * _powers(length)).sum(axis=1, dtype=np.uint64))
                here = (block >= first) & (block < first + BLOCKS_AT_ONCE)
                block = block[here] - first
                yield pd.DataFrame({"page": block // _PAGE, "block": block % _PAGE, "bits": bits[here].view(np.int64)})

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        page = np.zeros(_PAGE, np.int64)
        np.bitwise_or.at(page, group["block"], group["bits"])
        return pd.DataFrame({"page": [key[0]], "blocks": [page.tobytes()]})

    pages = words.select("word").mapInPandas(place, "page long, block long, bits long").groupBy("page").applyInPandas(
        fill, "page long, blocks binary")
    stretch = np.zeros(-(-min(BLOCKS_AT_ONCE, shards.total - first) // _PAGE) * _PAGE, np.uint64)
    for row in pages.toLocalIterator():
        stretch[row.page * _PAGE:(row.page + 1) * _PAGE] = np.frombuffer(row.blocks, np.uint64)
    return stretch


def edits(words: np.ndarray, passes) -> Iterator[tuple[str, str]]:
    """Pairs of a word and an edit of it that may be a word too.

    ``words`` have one length. Edits are one letter shorter, or have one letter replaced by a later
    one of the alphabet: each pair of near words is found from one side. ``passes(length, sums)``
    tells which edits to keep.
    """
    letters = _letters(words)
    length = letters.shape[1]
    terms = _code(letters) * _powers(length)
    sums = terms.sum(axis=1, dtype=np.uint64)[:, None]
    if length > 1:
        before = terms.cumsum(axis=1, dtype=np.uint64) - terms
        shorter = before + (sums - before - terms) * _BASE_INVERSE
        # Deleting any letter of a repeated one gives the same word.
        row, at = np.nonzero(np.pad(letters[:, 1:] != letters[:, :-1], ((0, 0), (0, 1)), constant_values=True))
        kept = passes(length - 1, shorter[row, at])
        for word, i in zip(words[row[kept]].tolist(), at[kept].tolist(), strict=True):
            yield word, word[:i] + word[i + 1:]
    rest = sums - terms
    for letter, code in zip(_ALPHABET, _code(_ALPHABET), strict=True):
        row, at = np.nonzero(letters < letter)
        kept = passes(length, rest[row, at] + code * _powers(length)[at])
        for word, i in zip(words[row[kept]].tolist(), at[kept].tolist(), strict=True):
            yield word, word[:i] + chr(letter) + word[i + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for each two words that differ by exactly one inserted, deleted or
    replaced letter, in both directions. ``words`` has distinct values in ``word``."""
    spark = words.sparkSession
    lengths = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    shards, found = Shards(lengths), None
    spread = words.select("word").repartition(sum(lengths.values()) // _TASK_WORDS + 1, "word")

    def finder(first: int):
        stretch = spark.sparkContext.broadcast(_filled_pages(words, shards, first))

        def passes(length: int, sums: np.ndarray) -> np.ndarray:
            if length not in shards.start:
                return np.zeros(0, np.int64)
            block, bits = shards.find(length, sums)
            here = np.flatnonzero((block >= first) & (block < first + BLOCKS_AT_ONCE))
            return here[stretch.value[block[here] - first] & bits[here] == bits[here]]

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for same in _by_length(batch["word"]):
                    yield pd.DataFrame(edits(same, passes), columns=["word", "near"], dtype=object)

        return find

    for first in range(0, shards.total, BLOCKS_AT_ONCE):
        some = spread.mapInPandas(finder(first), "word string, near string")
        found = some if found is None else found.unionAll(some)
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found.join(words.select(F.col("word").alias("near")), "near", "left_semi")
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both))


def _followed(links: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends, after at most ``steps``."""
    roots = links.select("word", F.col("form").alias("root"))
    done = 1
    while done < steps:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        done *= 2
    return roots


def spelling_groups(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                    min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word of the texts: ``word``, its correct ``form`` (null if it is no variant),
    the ``root`` where following forms ends, occurrences ``n``, number of near words ``n_near`` and
    occurrences of the form ``form_n``.

    A word's form is the most frequent of its near words (of equals, the first in code point order),
    if that is ``ratio`` times as frequent as the word, or more. Null and empty texts have no words;
    no words, no rows. Repeated rows count as often as they occur.
    """
    if ratio < 2:
        raise ValueError("a correct form has to be at least twice as frequent as its variants")
    words = saved(word_counts(docs, text_col, min_length, min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    form_n = -F.col("best")["n"]
    is_form = form_n >= F.lit(ratio) * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, form_n).alias("form_n")), "forms")
    # Each step to a form multiplies the occurrences, which bounds their number.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = _followed(forms.where("form is not null"), math.ceil(math.log(most, ratio)) + 1)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
