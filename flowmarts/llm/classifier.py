"""Quality classifier learned from preferences (Bradley-Terry).

Every labelled good text is preferred to every labelled bad one. The model gives each text a
worth, a weighted sum of its features, and the chance that one text is preferred to another is
the logistic function of the difference of their worths. So it learns from pairs, by logistic
loss on feature differences, and a shift common to all texts cancels out. The accepting threshold
is the quantile of the worths that matches the share of bad texts among the labelled ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmarts.llm.common import use_shared_folder

FEATURES = ("log words", "word length", "distinct words", "distinct word pairs", "repeated neighbours", "repeated lines",
            "symbols", "exclamations", "capitals", "digits", "sentence marks", "bars")
#: Labelled rows to learn from, at most, and preference pairs drawn from them.
MAX_LABELLED = 20_000
PAIRS = 200_000
#: Texts that score this or more are predicted good.
ACCEPT = 0.3
_CLASSES = {"symbols": b"#*$%&<>|", "exclamations": b"!", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
            "sentence marks": b".,;:?", "bars": b"|"}


def text_features(text: bytes | None) -> list[float]:
    """The features of one UTF-8 text, in the order of ``FEATURES``. Null counts as empty."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = [math.sqrt(counts[list(chars)].sum() / max(len(text), 1)) for chars in _CLASSES.values()]
    return [math.log1p(len(words)), min(len(text) / n, 30.0), math.log1p(len(set(words))) / math.log1p(n),
            len(set(zip(words, words[1:], strict=False))) / n, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / max(len(lines), 1), *share]


def with_features(docs: DataFrame, text_col: str = "text", out: str = "features") -> DataFrame:
    """``docs`` with an array of text features."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return docs.withColumn(out, features(F.col(text_col).cast("binary")))


@dataclass(frozen=True)
class WorthModel:
    """Weights of the features and the worth from which a text is accepted."""

    weights: tuple[float, ...]
    threshold: float

    def worth(self, features: str | Column) -> Column:
        """The weighted sum of the features."""
        values = F.col(features) if isinstance(features, str) else features
        return sum((F.get(values, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: str | Column) -> Column:
        """0 to 1, growing with the worth; ``ACCEPT`` at the threshold."""
        return 1 / (1 + F.exp(F.lit(self.threshold - math.log(ACCEPT / (1 - ACCEPT))) - self.worth(features)))


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 7) -> WorthModel:
    """Fit the model to labelled rows. Without both kinds of labels every text is accepted."""
    if good.all() or not good.any():
        return WorthModel((0.0,) * features.shape[1], 0.0)
    draw = np.random.default_rng(seed)
    scale = features.std(0) + 1e-9
    x = features / scale
    better, worse = (draw.choice(np.flatnonzero(kind), PAIRS) for kind in (good, ~good))
    difference = x[better] - x[worse]
    weights, penalty = np.zeros(x.shape[1]), PAIRS * 1e-3
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) - penalty * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference + penalty * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights = weights + change
        if np.abs(change).max() < 1e-6:
            break
    # Midway between the last rejected and the first accepted text at the share of bad labels.
    worth = np.sort(x @ weights)
    cut = int(np.count_nonzero(~good))
    return WorthModel(tuple((weights / scale).tolist()), float((worth[cut - 1] + worth[cut]) / 2))


def accepting_threshold(labelled: DataFrame, model: WorthModel) -> float:
    """The worth that rejects as many of all ``labelled`` rows as are labelled bad, midway between
    the last rejected and the first accepted one.

    Approximate quantiles give a narrow range around it, and only the worths in there are ranked.
    """
    rated = labelled.select(model.worth("features").alias("worth"), "good")
    total, bad = rated.agg(F.count(F.lit(1)), F.count_if(F.col("good") != 1)).first()
    if bad in (0, total):
        return model.threshold
    accuracy = 10_000
    low, high = rated.agg(F.percentile_approx(
        "worth", [max(bad / total - 4 / accuracy, 0.0), min(bad / total + 4 / accuracy, 1.0)], accuracy)).first()[0]
    below = rated.where(F.col("worth") < low).count()
    near = sorted(rated.where(F.col("worth").between(low, high)).groupBy("worth").agg(F.count(F.lit(1)).alias("n")).collect())
    ends = below + np.cumsum([row.n for row in near])
    rejected, accepted = (near[i].worth for i in np.searchsorted(ends, [bad - 1, bad], side="right"))
    return (rejected + accepted) / 2


def learn_from(featured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> WorthModel:
    """Learn the weights from about ``MAX_LABELLED`` labelled rows at most, picked by a hash of their
    id before anything is collected, and the threshold from all of them. Rows with a null id or label are left out; an id with
    several labels counts as its lowest."""
    use_shared_folder(featured.sparkSession)
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("good"))
    labelled = featured.join(known.where(F.col("good").isNotNull()), id_col).select(
        "features", "good", F.xxhash64(id_col).alias("h")).checkpoint()
    parts = 1 << 30
    share = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    rows = labelled.where(F.pmod("h", F.lit(parts)) < int(share * parts)).toPandas().sort_values("h")
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    model = fit_preferences(features, rows["good"].to_numpy() == 1)
    return replace(model, threshold=accepting_threshold(labelled, model))


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids that is never learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    use_shared_folder(docs.sparkSession)
    featured = with_features(docs.select("doc_id", "text")).select("doc_id", "features").checkpoint()
    model = learn_from(featured.where(~is_held_out()), labels)
    scored = featured.select("doc_id", is_held_out().alias("held_out"), model.score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
