"""The trie of shared conversation prefixes, for reusing computed prefixes.

Each distinct conversation is a sequence of turn digests.  Once the sequences
are sorted, the members of a prefix are neighbours, and the number of turns
that neighbours share (their LCP) tells how far they reach.  A sparse table
holds the least LCP of every run of 1, 2, 4, ... rows.  With it, each candidate
prefix searches its left and right extents by halving steps, independently of
all others, and running totals over the rows between them give its figures.

The sorted rows are cut into blocks, one per task.  A prefix that crosses a
border has a piece in each block; there are at most as many of those per border
as the neighbours there share turns, and their figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.session import scratch_table

DIGEST = 16  # bytes of a turn's digest
TURNS_PER_BLOCK = 1 << 20
IDS_PER_CHUNK = 512
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PIECES = (
    "node binary, parent_node binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turn digests in order (``key``), the bytes of each text (``sizes``) and a digest of all (``same``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    size = F.octet_length(text).cast("long")
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), size.alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    key = F.unhex(F.array_join(F.transform("said", lambda t: t["digest"]), ""))
    return said.select("conv_id", key.alias("key"), F.transform("said", lambda t: t["size"]).alias("sizes"), F.md5(key).alias("same"))


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted (``same``, ``conv_id``) rows as comma-joined runs of ids."""
    for batch in batches:
        part = (batch.groupby("same", sort=False).cumcount() // IDS_PER_CHUNK).rename("part")
        runs = batch.groupby(["same", part], sort=False)["conv_id"]
        yield pd.DataFrame({"first_id": runs.first(), "ids": runs.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()[["same", "first_id", "ids"]]


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each ``same``'s runs, which come in order; no more than one batch is held."""
    current, state = None, None
    for batch in batches:
        done = []
        for same, ids in zip(batch["same"], batch["ids"]):
            if same == current:
                state.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, state.hexdigest()))
            current, state = same, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["same", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, state.hexdigest())], columns=["same", "ends_sha256"])


def _distinct(sequences: DataFrame, blocks: int) -> DataFrame:
    """One row per distinct sequence: its least ``conv_id``, number of conversations ``n`` and digest of their ids."""
    grouped = sequences.groupBy("same", "key", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    grouped = scratch_table(grouped, "distinct-conversations")
    repeated = sequences.select("same", "conv_id").join(grouped.where("n > 1").select("same"), "same", "left_semi")
    order = ["same", "conv_id"]
    runs = repeated.repartitionByRange(blocks, *order).sortWithinPartitions(*order).mapInPandas(_join_ids, "same string, first_id long, ids string")
    hashed = runs.repartition(blocks, "same").sortWithinPartitions("same", "first_id").mapInPandas(_hash_ids, "same string, ends_sha256 string")
    alone = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    return grouped.join(hashed, "same", "left").select("key", "sizes", "conv_id", "n", F.coalesce("ends_sha256", alone).alias("ends_sha256"))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences start with in common; -1 if one is missing."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(np.argmax(differs)) if differs.any() else size) // DIGEST


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """The least of every run of 1, 2, 4, ... values, by the run's first position."""
    table = [values]
    while (step := 1 << (len(table) - 1)) * 2 <= len(values):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def extents(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that share ``depths`` turns with ``rows``; ``table`` is that of the LCPs."""
    n, left, right = len(table[0]), rows.copy(), rows.copy()
    for level in reversed(range(len(table))):
        run, least = 1 << level, table[level]
        start = left - run + 1
        left -= run * ((start > 0) & (least[np.maximum(start, 0)] >= depths))
        start = right + 1
        right += run * ((start + run <= n) & (least[np.minimum(start, len(least) - 1)] >= depths))
    return left, right


def least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last``, by two runs that cover them."""
    levels, found = np.frexp(last - first + 1)[1] - 1, np.empty(len(first), table[0].dtype)
    for level in np.unique(levels):
        at = levels == level
        found[at] = np.minimum(table[level][first[at]], table[level][last[at] - (1 << level) + 1])
    return found


def _node_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of ``key`` up to ``depth`` turns."""
    state, names = hashlib.blake2b(digest_size=DIGEST), []
    for turn in range(depth + 1):
        names.append(state.copy().digest())
        state.update(key[turn * DIGEST : (turn + 1) * DIGEST])
    return names


def _block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The prefixes of one block of sorted sequences; ``node`` names those that cross its borders."""
    block = block.sort_values("key", ignore_index=True)
    keys, n = block["key"].tolist(), len(block)
    before, after = int(block["before"][0]), int(block["after"][0])
    lengths = np.array([len(k) // DIGEST for k in keys])
    lcp = np.array([-1] + [shared_turns(a, b) for a, b in zip(keys, keys[1:])])
    new_from = np.concatenate(([before], lcp[1:]))  # turns that the row before has too, also across the border

    # bytes of a row's first d texts, at starts[row] + d
    starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    sums = np.concatenate([np.concatenate(([0], np.cumsum(s, dtype=np.int64))) for s in block["sizes"]])
    upto = lambda rows, depths: sums[starts[rows] + np.maximum(depths, 0)]
    every = np.arange(n)
    all_bytes, copies = upto(every, lengths), block["n"].to_numpy()
    total = lambda values: np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    convs, spoken = total(copies), total(copies * all_bytes)
    stored = total(all_bytes - upto(every, new_from))
    leaves = total(lengths != np.append(lcp[1:], after))

    counts = lengths - lcp
    first = np.concatenate(([0], np.cumsum(counts)[:-1]))
    rows = np.repeat(every, counts)
    depths = np.arange(len(rows)) - first[rows] + lcp[rows] + 1
    table = sparse_table(lcp)
    _, last = extents(table, rows, depths)
    parent_rows, _ = extents(table, rows, depths - 1)
    parents = first[parent_rows] + depths - 1 - lcp[parent_rows] - 1
    parents[0] = 0  # the root, or its piece

    members = convs[last + 1] - convs[rows]
    place = np.sort(lcp * n + every)  # a child starts where a row shares just the prefix with the one before
    branches = np.searchsorted(place, depths * n + last + 1) - np.searchsorted(place, depths * n + rows + 1)
    own_child = (lengths[rows] > depths) & (new_from[rows] <= depths)
    said = spoken[last + 1] - spoken[rows] - members * upto(rows, depths - 1)
    once = stored[last + 1] - stored[rows + 1] + all_bytes[rows] - upto(rows, np.maximum(depths - 1, new_from[rows]))
    least = least_between(sparse_table(block["conv_id"].to_numpy()), rows, last)

    crossing = ((rows == 0) & (depths <= before)) | ((last == n - 1) & (depths <= after))
    names = np.full(len(rows), None, object)
    for row in np.unique(rows[crossing]):
        at = np.flatnonzero(crossing & (rows == row))
        named = _node_names(keys[row], int(depths[at].max()))
        for i in at:
            names[i] = named[depths[i]]
    inner = depths > 0
    ends = block["ends_sha256"].to_numpy()[rows]
    return pd.DataFrame(
        {
            "node": names,
            "parent_node": np.where(inner, names[parents], None),
            "depth": depths,
            "conv_id": least,
            "parent_conv_id": pd.array(least[parents], "Int64"),
            "n_convs": members,
            "n_children": branches + own_child,
            "n_leaves": leaves[last + 1] - leaves[rows],
            "saved_tokens": said - once,
            "ends_sha256": np.where(depths == lengths[rows], ends, None),
        }
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` (the least that starts with the prefix), ``depth`` (its
    turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (UTF-8 bytes that are computed once instead of for each
    conversation, over the whole subtree) and ``ends_sha256`` (a digest of the
    ids of conversations that end here).  The root has depth 0 and no parent.

    Turns are ordered by ``turn``, NULL first, and equal ones by their content;
    a NULL role or text is an empty one.  Rows without ``conv_id`` are left
    out.  ``conversations`` may name further ids, also without turns; without
    any conversation the result is empty.  Other columns are ignored.

    A task holds about 40 bytes per turn of a conversation, not its texts.
    """
    spark = turns.sparkSession
    sequences = scratch_table(_sequences(turns, conversations), "conversation-turns")
    size = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TURNS_PER_BLOCK))
    ordered = _distinct(sequences, blocks).repartitionByRange(blocks, "key").sortWithinPartitions("key")
    ordered = scratch_table(ordered.withColumn("block", F.spark_partition_id()), "sorted-conversations")

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([shared_turns(x, y) for x, y in zip(a, b)], dtype="int64")

    by_block = Window.orderBy("block")  # one row per block
    ends = ordered.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    ends = ends.select("block", "low", "high", F.lag("high").over(by_block).alias("previous"), F.lead("low").over(by_block).alias("next"))
    borders = ends.select("block", shared("previous", "low").alias("before"), shared("high", "next").alias("after"))
    pieces = ordered.join(borders, "block").groupBy("block").applyInPandas(_block_nodes, PIECES)
    pieces = scratch_table(pieces, "prefix-pieces")

    crossing = pieces.where("node is not null").groupBy("node", "parent_node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in SUMS], F.max("ends_sha256").alias("ends_sha256"),
    )
    crossing = scratch_table(crossing, "crossing-prefixes")
    parents = crossing.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("least"))
    nodes = pieces.where("node is null").unionByName(crossing).join(parents, "parent_node", "left")
    parent: Column = F.when(F.col("depth") > 0, F.coalesce("least", "parent_conv_id"))
    return nodes.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
