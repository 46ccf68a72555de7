"""Text quality by support vectors over naive-Bayes-weighted n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import text_or_empty

PAIR_BITS, TRIPLE_BITS = 16, 17
REPEATS = (1, 4, 16, 64)  # at least so many words follow an equal word
FIRST_REPEAT = (1 << PAIR_BITS) + (1 << TRIPLE_BITS)
ALWAYS = FIRST_REPEAT + len(REPEATS)  # a feature of every text, for the intercept
FEATURES = ALWAYS + 1
HASH_FACTOR = 0x9E3779B1  # the golden ratio in 32 bits
PER_CLASS = 1500


class NgramIndicator:
    """Which byte pairs and (hashed) byte triples occur in a text, and how often word pairs ``w w``."""

    def __init__(self) -> None:
        self.seen = np.zeros(FEATURES, bool)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), "u1").astype("uint32")
        pairs = raw[:-1] << 8 | raw[1:]
        triples = (pairs[:-1] << 8 | raw[2:]) * np.uint32(HASH_FACTOR) >> np.uint32(32 - TRIPLE_BITS)
        self.seen[pairs] = True
        self.seen[triples + (1 << PAIR_BITS)] = True
        words = text.split()
        repeated = sum(map(eq, words, islice(words, 1, None)))
        self.seen[[FIRST_REPEAT + i for i, n in enumerate(REPEATS) if repeated >= n] + [ALWAYS]] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found.astype("int32")


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; ``scales`` are their squares."""

    weights: np.ndarray
    scales: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        length = np.sqrt(self.scales[features].sum()) or 1.0
        margin = self.weights[features].sum() / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray,
              passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss model, by dual coordinate descent."""
    weights, duals = np.zeros(FEATURES), np.zeros(len(rows))
    norms = np.array([float(v @ v) or 1.0 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), costs[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights


def fit_quality(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model from n-gram indicators and 0/1 labels; every fifth row sets the scale of the scores.

    Without rows of both classes there is nothing to learn, and every score is 0.5.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 1.0, 0.0)
    rates = [(np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == c]),
                          minlength=FEATURES) + 1) / ((labels == c).sum() + 2) for c in (0, 1)]
    ratio = np.log(rates[1]) - np.log(rates[0])
    ratio[ALWAYS] = 1
    values = [ratio[r] / (np.linalg.norm(ratio[r]) or 1.0) for r in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    costs = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) * 10

    held = np.arange(len(rows)) % 5 == 4
    if len(set(signs[held])) < 2 or len(set(signs[~held])) < 2:
        held[:] = False
    train = np.flatnonzero(~held)
    weights = fit_hinge([rows[i] for i in train], [values[i] for i in train], signs[train], costs[train])
    judged = np.flatnonzero(held) if held.any() else train
    margins = np.array([weights[rows[i]] @ values[i] for i in judged])
    slope, shift = _fit_scale(margins, signs[judged] > 0)
    return QualityModel(weights * ratio, ratio ** 2, slope, shift)


def _fit_scale(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from margin to probability, classes weighted alike."""
    n = np.array([(~good).sum(), good.sum()])
    target = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = 1 / n[good.astype(int)]
    x = np.stack([margins, np.ones_like(margins)])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-6 * np.eye(2),
                               x @ (weight * (p - target)) + 1e-6 * at)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class, drawn by a hash of their id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        drawn = part if drawn is None else drawn.union(part)

    def indicate(texts: pd.Series) -> pd.Series:
        return pd.Series(map(NgramIndicator(), texts))

    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sample = (texts.join(F.broadcast(drawn), "id")  # at most two classes of per_class ids
              .select("id", "label", F.pandas_udf(indicate, "array<int>")("text").alias("features"))
              .orderBy(F.xxhash64("id", "label")).toPandas())
    return fit_quality([np.asarray(f, "int64") for f in sample["features"]], sample["label"].to_numpy("int64"))


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """A score from 0 to 1 for each whole text; a null text counts as empty and gets one too."""
    def score(texts: pd.Series) -> pd.Series:
        features = NgramIndicator()
        return pd.Series([model.score(features(t)) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text_or_empty(text_col))
