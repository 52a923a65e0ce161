"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are hashed words, pairs of neighbouring words and pairs with one word
between.  Each weight has its own learning rate, and the L1 penalty leaves only
features that keep telling the classes apart, so the model is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.tokens import byte_classes, hash_tokens, scramble

BITS = 20
MAX_TRAINING = 12_000  # labelled documents that a model is fitted on, at most
LETTERS = byte_classes(bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]))


def hashed_features(text: bytes | None) -> np.ndarray:
    """The distinct features of ``text`` as numbers below ``2**BITS``."""
    words = hash_tokens(text and text.lower(), LETTERS)
    pairs = [scramble(words[:-gap] + np.uint64(gap) * words[gap:].byteswap()) for gap in (1, 2) if len(words) > gap]
    return np.unique(np.concatenate([words, *pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Ftrl:
    """A sparse logistic model and the state that its training needs."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, 1 << BITS)  # the last one is the bias
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] = grown


def fit(examples: list[np.ndarray], labels: np.ndarray, passes: int = 5, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Train on feature lists; the features with a weight and their weights, bias last."""
    model, random = Ftrl(), np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(examples)):
            model.learn(examples[i], labels[i])
    weights = model.weights(slice(None))
    kept = np.flatnonzero(weights)
    return np.append(kept[kept < 1 << BITS], 1 << BITS), np.append(weights[kept[kept < 1 << BITS]], weights[-1])


def predict(features: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> float:
    kept, weights = model
    at = np.searchsorted(kept[:-1], features)
    at = at[kept[at] == features]
    return float(1 / (1 + np.exp(-np.clip(weights[at].sum() + weights[-1], -30, 30))))


def training_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` labelled documents, the same ones each time.

    A document with several labels takes the largest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    one = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> DataFrame:
    """Fit a model on labelled ``documents``; a table of ``feature`` and ``weight``, ordered, bias last.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  At most ``most``
    documents are used, which bounds what the single training task holds.
    """
    sample = training_sample(labels, "toxic", most)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch.doc_id, "label": batch.label, "features": [hashed_features(t) for t in batch.text]}
            )

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = pd.concat([pd.DataFrame(columns=["doc_id", "label", "features"]), *batches])
        examples = examples.sort_values("doc_id", kind="stable")
        kept, weights = fit([np.asarray(x) for x in examples.features], examples.label.to_numpy(int))
        yield pd.DataFrame({"feature": kept, "weight": weights})

    hashed = texts.mapInPandas(features, "doc_id long, label int, features array<int>")
    return hashed.repartition(1).mapInPandas(train, "feature int, weight double")


def toxicity_score(text: Column, model: DataFrame) -> Column:
    """A column with the probability that ``text`` is toxic.

    ``model`` comes from ``train_toxicity`` and is sent to all tasks.  It has
    at most ``2**BITS`` rows (12 MB) and, with the L1 penalty, far fewer.  A
    text without words, or NULL, gets the share that the bias states.
    """
    rows = model.orderBy("feature").toPandas()
    if rows.empty:  # no labelled document
        rows = pd.DataFrame({"feature": [1 << BITS], "weight": [0.0]})
    fitted = (rows.feature.to_numpy(), rows.weight.to_numpy())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([predict(hashed_features(t), fitted) for t in texts], dtype=float)

    return score(text.cast("binary"))
