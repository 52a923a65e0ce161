"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most three bits agree in at least
five of their eight bytes.  An inverted index over positional bytes finds the
pairs that can reach this count.  The bytes that two fingerprints share are
tallied, pairs below the guaranteed count go, and the others are verified bit
by bit.

A list of all fingerprints with one given byte would hold one in 256 of them,
so its pairs would grow with the square of the corpus.  The index therefore
keys its lists by four positional bytes at once.  The fourteen sets of four
positions whose numbers XOR to zero suffice: any three positions lie in one of
them, and the four positions outside a set form a set too, so at most three
differing bytes always leave one whole set equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.components import connected_components
from supplylake.session import scratch_table

BYTES = 8
POSITION_SETS = tuple(s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0)
SEED = 42
WORDS_AT_ONCE = 1 << 16
LIST_PART = 1024  # fingerprints of one index list that are compared in one block


def _shingles(text: bytes, length: int) -> Iterator[list[bytes]]:
    """The shingles of ``text`` in runs; shingles joined by single spaces, repeats included."""
    words = text.lower().split()
    if len(words) < length:
        yield [b" ".join(words)] if words else []
        return
    for first in range(0, len(words) - length + 1, WORDS_AT_ONCE):
        run = words[first : first + WORDS_AT_ONCE + length - 1]
        joined = b" ".join(run)
        ends = np.cumsum(np.fromiter(map(len, run), np.int64, len(run)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        yield [
            joined[start:end]
            for start, end in zip(starts[: len(run) - length + 1].tolist(), ends[length - 1 :].tolist())
        ]


def simhash(text: bytes | None, length: int = 3) -> int:
    """The 64-bit fingerprint: a bit is set if over half of the shingles' hashes set it."""
    ones, total = np.zeros(64, np.int64), 0
    for shingles in _shingles(text or b"", length):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, length: int = 3) -> Column:
    """The SimHash fingerprint of ``text`` as a long; zero for NULL or a text without words."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, length) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def _shared_bytes(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of fingerprints, the number of positions with equal bytes."""
    return ((values[:, None] ^ other[None, :]).view(np.uint8).reshape(len(values), len(other), BYTES) == 0).sum(2)


def _forest(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what the pairs within ``max_distance`` bits connect, one fewer than nodes at most.

    Nodes are reached breadth-first, each from the first linked node found, so
    a dense group of near copies gives few links instead of all its pairs.
    """
    left, links = np.arange(len(values)), []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            found = np.zeros(len(left), bool)
            for node in front:
                open_ = np.flatnonzero(~found)
                near = _shared_bytes(values[node : node + 1], values[left[open_]])[0] >= BYTES - max_distance
                differing = (values[node] ^ values[left[open_[near]]]).view(np.uint64)  # a signed count is of the absolute value
                near[near] = np.bitwise_count(differing) <= max_distance
                links += [(int(values[node]), int(values[left[i]])) for i in open_[near]]
                found[open_[near]] = True
            front, left = left[found], left[~found]
    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints, column ``fingerprint``.

    They connect exactly the fingerprints that chains of pairs within
    ``max_distance`` bits (three at most) connect.  A list of the index with
    many fingerprints is compared in blocks of bounded size, on as many tasks.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the index guarantees pairs of at most three differing bits")
    hexed = F.lpad(F.hex("fingerprint"), 16, "0")
    keys = F.array(
        *[
            F.concat(F.lit(chr(65 + n)), *[F.substring(hexed, 2 * p + 1, 2) for p in positions])
            for n, positions in enumerate(POSITION_SETS)
        ]
    )
    index = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    shared = index.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / LIST_PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    listed = index.join(shared, "key").select("fingerprint", "key", own.alias("own"), parts.alias("parts"))
    blocks = listed.select(
        "fingerprint",
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("parts") - 1),
                lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
            )
        ).alias("block"),
    )
    candidates = blocks.groupBy("key", "block").agg(F.collect_list("fingerprint").alias("together"))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _forest(np.asarray(x, np.int64), max_distance)] for x in lists])

    pair = F.col("together")
    single = F.bit_count(F.get(pair, F.lit(0)).bitwiseXOR(F.get(pair, F.lit(1)))) <= max_distance
    two = candidates.where(F.size("together") == 2).where(single)
    more = candidates.where(F.size("together") > 2).select(F.explode(linked("together")).alias("link")).select("link.*")
    return two.select(F.get(pair, F.lit(0)).alias("a"), F.get(pair, F.lit(1)).alias("b")).union(more).distinct()


def near_duplicates(documents: DataFrame, length: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` and its ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and a component holds all that chains of links reach.  Its id is
    its least ``doc_id``.  Texts without words have fingerprint zero and are
    linked by it like any others.  Rows that repeat a ``doc_id`` are each
    returned; a row without one takes part, but names no component unless
    nothing else is in it (then NULL).  Other columns are ignored.

    Equal fingerprints are one node of the graph, so copies add no links.
    """
    prints = scratch_table(documents.select("doc_id", fingerprint(F.col("text"), length).alias("fingerprint")), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(fingerprint_links(nodes.select("fingerprint"), max_distance))
    grouped = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
