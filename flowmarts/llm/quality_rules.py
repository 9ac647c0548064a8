"""Quality filtering by weak supervision.

Simple rules look at counts taken from each text and vote that it is good, vote that it is bad,
or abstain. Nobody labels texts: expectation-maximisation over all vote patterns estimates how
often each rule is right, and every document gets the posterior probability of being good. So a
hint that ordinary texts of the corpus give as well, such as few full stops, does not reject a
text, and a vote that only junk gets does.

Only built-in column functions are used. The model is fitted on the table of distinct vote
patterns, which has at most one row for each set of rules that vote, whatever the corpus.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.common import free_name, saved, use_shared_folder, words_of

#: Words of one repeated passage.
WINDOW = 8
#: Distinct words are counted in blocks of so many words, as their share falls with the length of a text.
BLOCK = 500
#: Longest of the short words that hold sentences together.
SHORT = 3
SYMBOLS = r"[#*$%&|<>]"
#: A text with fewer words, or with a larger share of words in repeated passages, always goes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents whose posterior probability of being good is below this go.
MIN_PROBABILITY = 0.5
#: Rounds of fitting, which settles in about ten. A warning tells if it has not by then.
ROUNDS = 100
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals",
           "n_distinct_words", "n_monotonous_words", "n_sentences", "n_short_words"]


@dataclass(frozen=True)
class Rule:
    """Votes ``says`` (1: good, -1: bad) where ``when`` holds, else abstains."""

    name: str
    says: int
    when: str

    def vote(self, signals: str) -> Column:
        return F.when(F.expr(self.when.replace("$", f"{signals}.")), self.says).otherwise(0)


#: The last rule makes the first guess when the model is fitted.
RULES = (
    Rule("symbols", -1, "$n_symbols > 0.1 * $n_words"),
    Rule("repeated passages", -1, "$n_repeat_words > 0.3 * $n_words"),
    Rule("repeated lines", -1, "$n_dup_lines > 0.5 * $n_lines"),
    Rule("exclamations", -1, "$n_marks > 0.1 * $n_words"),
    Rule("capitals", -1, "$n_capitals > 0.4 * $word_chars"),
    Rule("word length", -1, "$word_chars > 15 * $n_words or $word_chars < 2 * $n_words"),
    Rule("no sentences", -1, "100 * $n_sentences < $n_words"),
    Rule("few short words", -1, "$n_short_words < 0.12 * $n_words"),
    Rule("short lines", -1, "$n_words < 4 * $n_lines"),
    Rule("vocabulary", -1, "$n_monotonous_words > 0.5 * $n_words"),
    Rule("ordinary prose", 1, "$n_symbols + $n_marks <= 0.04 * $n_words and $n_capitals <= 0.15 * $word_chars"
         " and $n_distinct_words > 0.3 * $n_words and $n_monotonous_words <= 0.1 * $n_words"),
)


def _passages(hashes: str) -> Column:
    """A hash of each run of ``WINDOW`` words, from the words' own hashes."""
    count = F.size(hashes) - (WINDOW - 1)
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))


def _blocks(hashes: str) -> Column:
    """Number of ``words`` and of ``distinct`` words in each block of the whole text."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(BLOCK))
    return F.transform(F.transform(starts, lambda i: F.slice(hashes, i, BLOCK)), lambda block: F.struct(
        F.size(block).alias("words"), F.size(F.array_distinct(block)).alias("distinct")))


def _total(items: str, count: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + count(item))


def _with_repeats(df: DataFrame, passages: str, out: str) -> DataFrame:
    """Count the words covered by passages that occur twice or more in the text.

    Sorting (hash, position) puts equal passages side by side, and each repeated passage adds
    the words that the one before it did not cover.
    """
    marked = F.sort_array(F.transform(F.col(passages), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(passages)) < F.size(passages)
    order, places = free_name(df, "order"), free_name(df, "places")
    df = df.withColumn(order, F.when(some, marked))
    at = F.col(order)
    same = F.filter(at, lambda x, i: (x["h"] == F.get(at, i - 1)["h"]) | (x["h"] == F.get(at, i + 1)["h"]))
    df = df.withColumn(places, F.sort_array(F.transform(same, lambda x: x["i"])))
    start = F.col(places)
    fresh = F.transform(start, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(start, i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn(out, F.coalesce(total, F.lit(0).cast("long"))).drop(order, places)


def with_signals(docs: DataFrame, text_col: str = "text", out: str = "signals") -> DataFrame:
    """``docs`` with a struct ``out`` of the counts the rules look at (see ``SIGNALS``). Null
    text counts as empty. An existing column ``out`` is replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, hashes, lines, passages, repeats, blocks = (
        free_name(docs, x) for x in ("words", "hashes", "lines", "passages", "repeats", "blocks"))
    df = docs.withColumns({words: words_of(text),
                           lines: F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w))).withColumns(
        {passages: _passages(hashes), blocks: _blocks(hashes)})
    df = _with_repeats(df, passages, repeats)

    def found(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    values = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")), "n_symbols": found(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": F.col(repeats),
        "n_lines": F.size(lines), "n_marks": found("!"), "n_capitals": found(r"\p{Lu}"),
        "n_distinct_words": _total(blocks, lambda b: b["distinct"]),
        "n_monotonous_words": _total(blocks, lambda b: F.when(b["distinct"] < 0.1 * b["words"], b["words"]).otherwise(0)),
    }
    values |= {"n_sentences": found(r"[.?](?=\s|$)"), "n_short_words": F.size(F.filter(words, lambda w: F.length(w) <= SHORT))}
    signals = F.struct(*(values[name].cast("long").alias(name) for name in SIGNALS))
    return df.withColumn(out, signals).drop(words, hashes, lines, passages, repeats, blocks)


@dataclass(frozen=True)
class Model:
    """Log-odds of a good text: ``start``, and for each rule what its vote and its silence add."""

    start: float
    steps: tuple[tuple[float, float], ...]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability of a good text from its votes."""
        odds = F.lit(self.start)
        for vote, (voted, silent) in zip(votes, self.steps, strict=True):
            odds = odds + F.when(vote != 0, voted).otherwise(silent)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: tuple[Rule, ...] = RULES) -> Model:
    """Fit the model to all votes (one column ``v0``, ``v1``, ... per rule).

    A rule counts by how much oftener it votes on texts of the kind it names than on others. One
    that good texts set off as well therefore weighs little, and one that is wrong more often than
    right weighs nothing. The first guess is that the texts for which the last rule votes are good.
    """
    names = [f"v{i}" for i in range(len(rules))]
    patterns = votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    good = F.when(F.col(names[-1]) > 0, 0.95).otherwise(0.05)
    model = None
    for _ in range(ROUNDS):
        kinds = [F.col("n") * good, F.col("n") * (1 - good)]
        sums = [F.sum(kind) for kind in kinds] + [F.sum(F.when(F.col(v) != 0, kind)) for v in names for kind in kinds]
        n_good, n_bad, *voted = (x or 0.0 for x in patterns.agg(*sums).first())
        before, model = model, Model(math.log((n_good + 1) / (n_bad + 1)), tuple(
            _steps(rule.says, (voted[2 * i] + 0.5) / (n_good + 1), (voted[2 * i + 1] + 0.5) / (n_bad + 1))
            for i, rule in enumerate(rules)))
        if before and all(math.isclose(a, b, abs_tol=0.01) for x, y in zip(before.steps, model.steps, strict=True)
                          for a, b in zip(x, y, strict=True)):
            return model
        good = model.probability([F.col(v) for v in names])
    warnings.warn(f"the quality rules have not settled after {ROUNDS} rounds", stacklevel=2)
    return model


def _steps(says: int, good: float, bad: float) -> tuple[float, float]:
    """What a rule's vote and its silence add, from the shares of good and of bad texts it votes on."""
    if (good - bad) * says <= 0:
        return 0.0, 0.0
    return math.log(good / bad), math.log((1 - good) / (1 - bad))


def judge(signalled: DataFrame, signals: str = "signals", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``p_good`` (posterior probability), ``base_failed`` and ``kept`` to rows that carry
    ``with_signals`` counts. The rows are read twice, so pass a saved table. Columns of those
    names are replaced. An empty table stays empty."""
    use_shared_folder(signalled.sparkSession)
    votes = [rule.vote(signals) for rule in rules]
    model = fit_rules(signalled.select(*(v.alias(f"v{i}") for i, v in enumerate(votes))), rules)
    s = F.col(signals)
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    judged = signalled.withColumns({"p_good": model.probability(votes), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_PROBABILITY))


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``p_good``."""
    use_shared_folder(docs.sparkSession)
    counts = with_signals(docs.select("doc_id", "text")).select("doc_id", "signals").checkpoint()
    return judge(counts).select(
        "doc_id", *(f"signals.{name}" for name in SIGNALS[:5]), "base_failed", "kept", "p_good")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    use_shared_folder(docs.sparkSession)
    signals = free_name(docs, "signals")
    packed = with_signals(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), out=signals)
    judged = judge(saved(packed.select("row", signals), "signals"), signals)
    return judged.where("kept").select("row.*")
