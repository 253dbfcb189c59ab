"""Text quality learned from preference pairs, in the manner of Bradley and Terry.

A document's score is linear in a few measures of its text. The weights are those for which, over
all pairs of a good and a bad labelled document, the good one most likely scores higher: logistic
loss on the difference of their measures. A quantile of the scores then separates the two kinds.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze

RIDGE = 1e-3
NEWTON_STEPS = 25
PRECISION = 5e-3
# Strengths are told apart in steps of a sixteenth, up to 32 on either side of the mean.
LEVELS_A_UNIT = 16
LEVELS = 32 * LEVELS_A_UNIT

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOPS = np.isin(_BYTES, [ord(c) for c in ".,"])
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT & ~_STOPS


def measures(text: str | None) -> np.ndarray:
    """What the score looks at: case, symbols, digits, repetition and word lengths of the whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    of_words = n + 10  # a few repeated words in a very short text say little
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    visible = max(1, counts[33:].sum())
    letters = max(1, counts[_UPPER].sum() + counts[_LOWER].sum())
    shares = np.array([
        counts[_UPPER].sum() / letters,
        counts[_SYMBOL].sum() / visible,
        counts[_STOPS].sum() / visible,
        counts[_DIGIT].sum() / visible,
        sum(map(eq, words, words[1:])) / of_words,
        max(Counter(words).values(), default=0) / of_words,
        counts[10] / of_words,
    ])
    return np.concatenate([shares, np.sqrt(shares), [np.log1p(n), min(visible / max(1, n), 50) / 10, n == 0]])


# Columns that hold the measures of a text.
MEASURES = [f"measure_{i}" for i in range(len(measures("")))]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, and the score that separates good from bad."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, found: np.ndarray) -> np.ndarray:
        return (found - self.centre) / self.spread @ self.weights

    def score(self) -> Column:
        """The probability-like score (0 to 1) of the column `text`; 0.5 lies at the threshold."""
        model = self

        @F.pandas_udf("double")
        def score(text: pd.Series) -> pd.Series:
            found = np.array([measures(t) for t in text]).reshape(len(text), -1)
            above = np.clip(model.strength(found) - model.threshold, -500, 500) if len(text) else []
            return pd.Series(1 / (1 + np.exp(-np.asarray(above, dtype=float))))

        return score(F.col("text"))


def _by_strength(rows: DataFrame, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per label, the rows of near equal strength together: how many they are, and the mean of their scaled measures."""
    scaled = [(F.col(name) - float(c)) / float(s) for name, c, s in zip(MEASURES, centre, spread)]
    strength = sum((value * float(w) for value, w in zip(scaled, weights)), F.lit(0.0))
    level = F.greatest(F.lit(-LEVELS), F.least(F.lit(LEVELS), F.floor(strength * LEVELS_A_UNIT)))
    found = rows.groupBy("label", level.alias("level")).agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(m) for v, m in zip(scaled, MEASURES)])
    table = found.orderBy("label", "level").toPandas()
    return {label: (of["n"].to_numpy(float), of[MEASURES].to_numpy(float)) for label, of in table.groupby("label")}


def _value_at(values: DataFrame, rank: int, total: int) -> float:
    """A value of column `strength` between those of rank `rank` and `rank` + 1 (from 1), found by counting in ever finer steps."""
    low, high = values.agg(F.min("strength"), F.max("strength")).first()
    below = 0
    for _ in range(4):
        width = (high - low) / 1000
        if width <= 1e-12:
            break
        inside = values.where(F.col("strength").between(low, high))
        counts = sorted(inside.groupBy(F.least(F.lit(999), F.floor((F.col("strength") - low) / width)).alias("step")).count().collect())
        for step, n in counts:
            if below + n >= rank:
                break
            below += n
        low, high = low + step * width, low + (step + 1) * width
        if below + n == rank:
            ends = values.agg(F.max(F.when(F.col("strength") < high, F.col("strength"))), F.min(F.when(F.col("strength") >= high, F.col("strength")))).first()
            return ends[0] + (1 - rank / total) * (ends[1] - ends[0]) if None not in ends else high
    return low


def fit_pairs(rows: DataFrame) -> QualityModel:
    """Fit the weights on all pairs of a good and a bad row of `rows` (label and the columns `MEASURES`).

    How likely one row of a pair wins depends on the two strengths alone. Rows of near equal strength
    are therefore summed up by Spark before they are paired, so that every row meets every row of the
    other kind at a cost that grows with the rows. Without rows of both kinds there is nothing to
    prefer: every score is then 0.5.
    """
    width = len(MEASURES)
    sizes = dict(rows.groupBy("label").count().collect())
    if len(sizes) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    total = sum(sizes.values())
    first = rows.agg(*[F.avg(m) for m in MEASURES], *[F.stddev_pop(m) for m in MEASURES]).first()
    centre, spread = np.array(first[:width]), np.array(first[width:]) + 1e-6
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="found").transform(rows)
    related = np.nan_to_num(Correlation.corr(vectors, "found").first()[0].toArray())
    weights = np.zeros(width)
    for _ in range(NEWTON_STEPS):
        levels = _by_strength(rows, centre, spread, weights)
        (n_good, good), (n_bad, bad) = levels[1], levels[0]
        pairs = np.outer(n_good / n_good.sum(), n_bad / n_bad.sum())
        wins = 1 / (1 + np.exp(-np.clip(np.subtract.outer(good @ weights, bad @ weights), -30, 30)))
        lost, doubt = pairs * (1 - wins), pairs * wins * (1 - wins)
        slope = lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad - RIDGE * weights
        crossed = good.T @ doubt @ bad
        between = (good.T * doubt.sum(axis=1)) @ good + (bad.T * doubt.sum(axis=0)) @ bad - crossed - crossed.T
        # How much rows of one level differ among themselves: what the levels' means leave of the whole.
        within = related - ((good.T * n_good) @ good + (bad.T * n_bad) @ bad) / total
        step = np.linalg.solve(between + 2 * doubt.sum() * within + RIDGE * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < PRECISION:
            break
    strength = sum(((F.col(m) - float(c)) / float(s) * float(w) for m, c, s, w in zip(MEASURES, centre, spread, weights)), F.lit(0.0))
    return QualityModel(centre, spread, weights, float(_value_at(rows.select(strength.alias("strength")), sizes[0], total)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all `labels` (doc_id, quality 1 or 0) and the texts they name.

    Labels without an id, a value of 0 or 1 or a document are passed over. The measures are taken and
    summed up by Spark tasks; only sums come to the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))

    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in text])

    # Measured before the join, so that a few numbers are shuffled for each text, and labels of any number fit.
    found = docs.select(F.col("doc_id").alias("labelled_id"), measured("text").alias("found")).join(known.hint("merge"), "labelled_id")
    rows = found.select("label", *[F.get("found", F.lit(i)).alias(m) for i, m in enumerate(MEASURES)])
    return fit_pairs(freeze(rows, docs.sparkSession, "measured-texts"))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 if the score is at least 0.5), one row per row of `docs`.

    Empty and null texts are scored like any other. Only the columns doc_id and text are read.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least 0.5."""
    return docs.where(model.score() >= 0.5)
