"""Near-duplicate embeddings by Euclidean hashing.

A vector's bucket in a hash table is its position along several random lines,
each cut into steps of equal width.  Close vectors often fall into the same
steps, distant ones seldom.  Several tables make sure that a close pair meets
in at least one of them, and an exact cosine decides about each pair that met.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.llm.components import connected_components
from supplylake.session import scratch_table

WIDTH = 2.0  # of a step, where unrelated unit vectors are 1.4 apart
STRANGERS = 2.0  # unrelated vectors per bucket that are accepted
RECALL = 0.999  # of pairs whose cosine just reaches the threshold
BLOCK = 1024  # vectors of one bucket that are compared with as many others at once
SEED = 29


def same_step(distance: float, width: float = WIDTH) -> float:
    """The chance that two vectors at ``distance`` fall into the same step of a random line."""
    steps = width / distance
    return erf(steps / sqrt(2)) - sqrt(2 / pi) / steps * (1 - exp(-steps * steps / 2))


def table_sizes(vectors: int, min_cosine: float) -> tuple[int, int]:
    """The number of hash tables and of lines in each, for this many ``vectors``.

    Lines are added with the logarithm of the number, so that a bucket holds
    equally few strangers at every size, and tables as that lowers the recall.
    """
    lines = max(1, ceil(log(max(vectors, 2) / STRANGERS) / -log(same_step(sqrt(2)))))
    met = same_step(sqrt(2 * (1 - min_cosine)) or 1e-9) ** lines
    return max(1, ceil(log(1 - RECALL) / log(1 - met))) if met < RECALL else 1, lines


def _unit(values) -> np.ndarray | None:
    """The vector scaled to length one; None if it is empty, zero or not finite throughout."""
    if values is None or not len(values):
        return None
    vector = np.asarray(values, np.float64)  # a NULL component turns into NaN
    most = np.abs(vector).max()
    if not np.isfinite(most) or most == 0:
        return None
    vector = vector / most
    return vector / np.linalg.norm(vector)


def _digest(data: bytes, length: int) -> bytes:
    return hashlib.blake2b(data, digest_size=length).digest()


def _hashes(tables: int, lines: int):
    """A column function: per usable vector and label a name, the unit vector as bytes and its bucket in each table."""

    @F.pandas_udf("key binary, vector binary, buckets array<long>")
    def hashes(embeddings: pd.Series, labels: pd.Series) -> pd.DataFrame:
        units = [_unit(v) for v in embeddings]
        found = [(None, None, None)] * len(units)
        by_size: dict[int, list[int]] = {}
        for i, (unit, label) in enumerate(zip(units, labels)):
            if unit is not None and label is not None:
                by_size.setdefault(len(unit), []).append(i)
        for size, at in by_size.items():
            draw = np.random.default_rng([SEED, size])
            directions, shifts = draw.standard_normal((size, tables * lines)), draw.uniform(0, 1, tables * lines)
            steps = np.floor(np.array([units[i] for i in at]) @ directions / WIDTH + shifts).astype("<i4")
            for i, rows in zip(at, steps.reshape(len(at), tables, lines)):
                name = _digest(labels[i].encode() + b"\0" + np.asarray(embeddings[i], "<f8").tobytes(), 16)
                found[i] = name, units[i].tobytes(), np.frombuffer(b"".join(_digest(row.tobytes(), 8) for row in rows), "<i8")
        return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in zip(("key", "vector", "buckets"), zip(*found) if found else [()] * 3)})

    return hashes


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a link matrix another one that it hangs on, -1 for one node per component."""
    up, open_ = np.full(len(linked), -1), np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not open_[root]:
            continue
        open_[root], front = False, [root]
        while front:
            node = front.pop()
            found = np.flatnonzero(linked[node] & open_)
            up[found], open_[found] = node, False
            front += found.tolist()
    return up


BLOCK_OF = ["label", "size", "table", "bucket", "low", "high"]


def _compare(rows: dict[str, np.ndarray], min_cosine: float) -> pd.DataFrame | None:
    """Links between the vectors of one block: how many copies each gains, and one link towards the rest of its component.

    A pair that already met in an earlier table adds no copies here.
    """
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows["key"]), -1)
    linked = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(linked, False)
    if rows["low"][0] != rows["high"][0]:  # each of the two parts has a block of its own
        linked &= rows["part"][:, None] != rows["part"][None, :]
    some = linked.any(axis=1)
    if not some.any():
        return None
    linked, keys = linked[some][:, some], rows["key"][some]
    up, fresh, buckets = _forest(linked), linked.copy(), np.stack(rows["buckets"][some])
    for earlier in range(rows["table"][0]):
        fresh &= buckets[:, None, earlier] != buckets[None, :, earlier]
    return pd.DataFrame({"key": keys, "links": fresh @ rows["n"][some], "peer": np.where(up >= 0, keys[up], None)})


def _compare_blocks(batches: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    """``_compare`` for each block of rows that come sorted by block."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        starts = np.flatnonzero((rows[BLOCK_OF] != rows[BLOCK_OF].shift()).any(axis=1))
        if batch is None:
            starts = np.append(starts, len(rows))
        columns = {name: rows[name].to_numpy() for name in rows}
        found = (
            _compare({name: values[a:b] for name, values in columns.items()}, min_cosine)
            for a, b in zip(starts, starts[1:]) if b - a > 1
        )
        if found := [f for f in found if f is not None]:
            yield pd.concat(found)
        rest = rows.iloc[starts[-1] :]


def _links(kinds: DataFrame, min_cosine: float) -> DataFrame:
    """``_compare`` for all blocks of all buckets that hold more than one of ``kinds``."""
    bucket = BLOCK_OF[:4]
    places = kinds.select("label", "size", "key", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy(*bucket).count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    met = places.join(shared, bucket).withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")),
    )
    blocks = met.select(*bucket, "key", "part", F.inline(others))
    held = blocks.join(kinds.select("key", "vector", "buckets", "n"), "key")
    held = held.repartition(*BLOCK_OF).sortWithinPartitions(*BLOCK_OF)
    return held.mapInPandas(lambda batches: _compare_blocks(batches, min_cosine), "key binary, links long, peer binary")


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``, ``component_id``.

    ``n_links`` counts the other vectors with the same label and a cosine of at
    least ``min_cosine``.  ``component_id`` is the least ``vec_id`` that chains
    of such links reach.  Vectors without label, and those that are NULL, zero
    or hold a NULL or infinite component, link with nothing; vectors of
    different length don't either.  Rows that repeat a ``vec_id`` are each a
    vector of their own.  A row without one takes part, but names no component
    unless nothing else is in it (then NULL).  Other columns are ignored.

    Equal vectors are compared once and counted as often as they occur.  A
    bucket with many different vectors is compared in blocks of bounded size,
    whose number grows with its square, since each link counts.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    hashes = _hashes(*table_sizes(rows.count(), min_cosine))
    hashed = scratch_table(rows.select("vec_id", "label", hashes("embedding", "label").alias("found")).select("vec_id", "label", "found.*"), "hashed-vectors")
    kinds = hashed.where("key is not null").groupBy("label", "key", "vector", "buckets").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("least")
    )
    kinds = scratch_table(kinds.withColumn("size", F.octet_length("vector")), "distinct-vectors")
    links = scratch_table(_links(kinds, min_cosine), "vector-links")

    groups = connected_components(links.where("peer is not null").select(F.col("key").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    placed = kinds.select("key", "n", "least").join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "key"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(named, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    alone = F.col("key").isNull()
    return hashed.select("vec_id", "key").join(found.withColumnRenamed("key", "kind"), F.col("key") == F.col("kind"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
