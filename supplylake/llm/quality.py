"""Quality scores from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's context vector is the sum of the random vectors of its
neighbours over the whole corpus.  Words in alike surroundings, such as
shouted words between exclamation marks, get alike vectors without labels.
A document is described by its words' pooled vectors, and a two-layer network
turns them into a probability that is calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.tokens import byte_classes, hash_tokens

WORDS = 1 << 14  # hashed vocabulary, which fixes the size of the vectors: 2 MB
DIMENSIONS = 32
REACH = 2  # neighbours on each side
BATCH = 1 << 20
MAX_TRAINING = 20_000  # labelled documents that a network is fitted on, at most
PARTS = byte_classes(
    bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]),
    b"0123456789",
    bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]),
)


def _index_places() -> tuple[np.ndarray, np.ndarray]:
    """Where each word's random vector holds its +1 and its -1.

    The number after the last word stands for the space between documents; its
    two places are equal, so it adds nothing.
    """
    random = np.random.default_rng(11)
    plus = random.integers(0, DIMENSIONS, WORDS + 1)
    minus = (plus + random.integers(1, DIMENSIONS, WORDS + 1)) % DIMENSIONS
    minus[WORDS] = plus[WORDS]
    return plus, minus


def word_numbers(text: bytes | None) -> np.ndarray:
    """The words, numbers and runs of marks in ``text`` as numbers below ``WORDS``."""
    return (hash_tokens(text, PARTS) % np.uint64(WORDS)).astype(np.int64)


def context_sums(texts: Iterator[bytes | None]) -> np.ndarray:
    """The summed random vectors of all neighbours of each word."""
    plus, minus = _index_places()
    sums, waiting, size = np.zeros(WORDS * DIMENSIONS, np.int64), [], 0
    gap = np.full(REACH, WORDS)

    def add() -> None:
        words = np.concatenate([*waiting, gap])
        for step in range(1, REACH + 1):
            for word, near in ((words[:-step], words[step:]), (words[step:], words[:-step])):
                inner = word < WORDS
                base, near = word[inner] * DIMENSIONS, near[inner]
                sums[:] += np.bincount(base + plus[near], minlength=len(sums))
                sums[:] -= np.bincount(base + minus[near], minlength=len(sums))

    for text in texts:
        numbers = word_numbers(text)
        waiting += [gap, numbers]
        size += len(numbers)
        if size >= BATCH:
            add()
            waiting, size = [], 0
    if waiting:
        add()
    return sums.reshape(WORDS, DIMENSIONS)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors for the hashed vocabulary, from all ``documents``."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = context_sums(text for batch in batches for text in batch.text)
        words = np.flatnonzero(found.any(axis=1))
        yield pd.DataFrame(found[words], columns=names).assign(word=words)[["word", *names]]

    names = [f"v{i}" for i in range(DIMENSIONS)]
    parts = documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(
        sums, "word long, " + ", ".join(f"{name} long" for name in names)
    )
    total = parts.groupBy("word").agg(*[F.sum(name).cast("double").alias(name) for name in names]).toPandas()
    vectors = np.zeros((WORDS, DIMENSIONS))
    vectors[total.word.to_numpy(int)] = total[names].to_numpy(float)
    return unit_vectors(vectors)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, without the direction that common words give to all."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    known = length[:, 0] > 0
    vectors = np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)
    if known.any():
        vectors[known] -= vectors[known].mean(axis=0)
    return vectors.astype(np.float32)


def pool(text: bytes | None, vectors: np.ndarray) -> np.ndarray:
    """What describes a document: mean and spread of its word vectors, and how varied its words are."""
    words = word_numbers(text)
    if not len(words):
        return np.zeros(2 * DIMENSIONS + 4, np.float32)
    counts = np.bincount(words)
    counts = counts[counts > 0] / len(words)
    total, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for start in range(0, len(words), BATCH):
        found = vectors[words[start : start + BATCH]]
        total += found.sum(axis=0, dtype=float)
        squares += (found * found).sum(axis=0, dtype=float)
    mean = total / len(words)
    spread = np.sqrt(np.maximum(squares / len(words) - mean * mean, 0))
    varied = [np.sqrt((counts * counts).sum()), len(counts) / len(words), np.log1p(len(words)) / 10, 1]
    return np.concatenate([mean, spread, varied]).astype(np.float32)


@dataclass
class Network:
    """Two layers and a temperature."""

    shift: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((x - self.shift) / self.scale) @ self.first)
        return _with_one(hidden) @ self.second

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, passes: int = 40, seed: int = 3) -> Network:
    """Fit on four fifths of the rows, and the temperature on the others."""
    random = np.random.default_rng(seed)
    if not len(x):
        width = 2 * DIMENSIONS + 4
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, 1)), np.zeros(2))
    order = random.permutation(len(x))
    held, rest = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(
        x[rest].mean(axis=0),
        x[rest].std(axis=0) + 1e-3,
        random.normal(0, 0.15, (x.shape[1] + 1, hidden)),
        random.normal(0, 0.15, hidden + 1),
    )
    inputs = _with_one((x - net.shift) / net.scale)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)]
    step = 0
    for _ in range(passes):
        for batch in np.array_split(random.permutation(rest), max(1, len(rest) // 64)):
            step += 1
            hid = np.tanh(inputs[batch] @ net.first)
            out = _with_one(hid)
            slope = (1 / (1 + np.exp(-np.clip(out @ net.second, -30, 30))) - y[batch]) / len(batch)
            back = np.outer(slope, net.second[:-1]) * (1 - hid * hid)
            for weight, gradient, (mean, square) in zip(
                (net.first, net.second), (inputs[batch].T @ back + 1e-4 * net.first, out.T @ slope), moments
            ):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                weight -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])

        def loss(temperature: float) -> float:
            return float(np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / temperature).mean())

        net.temperature = min(np.geomspace(0.5, 10, 60).tolist(), key=loss)
    return net


def describe(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and the pooled ``description`` of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series([pool(text, shared.value) for text in texts], dtype=object)

    return documents.select("doc_id", pooled(F.col("text").cast("binary")).alias("description"))


def train_quality(described: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> Network:
    """Fit the network on at most ``most`` labelled documents (about 5 MB).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); of several labels for
    one document the least counts.
    """
    known = labels.where("quality is not null and doc_id is not null")
    one = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    sample = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = described.join(sample, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(rows.description.to_list()) if len(rows) else np.empty((0, 0))
    return train_network(x.astype(float), rows.label.to_numpy(float))


def quality_score(description: Column, network: Network) -> Column:
    """A column with the probability that the described document is of good quality."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(network.probability(np.stack(rows.to_list()).astype(float)) if len(rows) else [], dtype=float)

    return score(description)
