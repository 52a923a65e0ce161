"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size in words, and each of its documents an expected
number of copies, which rises with the document's size.  Whole copies are
certain.  The rest is the chance of one more: documents are ranked by the odds
of a random number over the odds of this chance, and taken in this order until
the target is met.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.llm.text import count_words
from supplylake.session import scratch_table

BINS = 1 << 16
SIZE_STEPS = 8  # groups of like sizes per doubling


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> dict[str | None, float]:
    """The target of each source, given one row per ``source`` with its ``size``.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    divide ``share`` times the size of all.  None gets more than
    ``most_copies`` times its own size; what it can't take goes to the others
    by weight.
    """
    rows = sorted(((r.source, float(r.size)) for r in sizes.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(rows)}
    most = {source: most_copies * size for source, size in rows}
    left, open_, targets = min(share * sum(s for _, s in rows), sum(most.values())), set(weight), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= most[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: most[s] for s in full}
        left, open_ = max(0.0, left - sum(most[s] for s in full)), open_ - full
    return targets


def document_key() -> Column:
    """What tells documents apart: ``doc_id``, or the text where that is missing."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def expected_copies(sizes: pd.DataFrame, target: float, most_copies: float, tilt: float) -> float:
    """The factor ``c`` for which ``c * size ** tilt`` copies of each document, but ``most_copies`` at most, make up ``target`` words.

    ``sizes`` has groups of documents: their mean ``size`` and their ``words`` in all.
    """
    weight, words = np.maximum(sizes["size"].to_numpy(), 1.0) ** tilt, sizes["words"].to_numpy(np.float64)
    if target >= most_copies * words.sum():
        return float(most_copies / weight.min())
    low, high = 0.0, float(most_copies / weight.min())
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (np.minimum(middle * weight, most_copies) * words).sum() < target else (low, middle)
    return high


def _plan(sized: DataFrame, targets: DataFrame, most_copies: float, tilt: float) -> DataFrame:
    """Per source its size, ``target`` and ``factor`` (see :func:`expected_copies`)."""
    step = F.floor(F.log2(F.greatest("size", F.lit(1))) * SIZE_STEPS)
    groups = sized.groupBy("source", step.alias("step")).agg(F.avg("size").alias("size"), F.sum("size").cast("double").alias("words"))
    known = groups.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(F.coalesce("of", F.lit("")).alias("name"), "of", "source_size", "target", "size", "words")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1][["of", "source_size", "target"]]
        return first.assign(factor=expected_copies(rows, first["target"].iat[0], most_copies, tilt))

    missing = F.col("of").isNull().alias("missing")
    return known.groupBy("name", missing).applyInPandas(solve, "of string, source_size long, target double, factor double")


def _take_in_order(ranked: DataFrame) -> DataFrame:
    """The documents that a first pass in rank order takes: those before the one that exceeds ``room``.

    Sizes are first summed in bins of the rank, so only documents in the bin
    where a source reaches its room are sorted, however large the source is.
    """
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.first("room").alias("bin_room"))
    before = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")) - F.col("bin_size")
    bins = bins.withColumn("before", before).where("before <= bin_room").withColumnsRenamed({"source": "s", "bin": "b"})
    near = ranked.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    whole = near.where("before + bin_size <= bin_room").select("document", "copy", "source", "size")
    order = Window.partitionBy("source").orderBy("rank", "document")
    last = near.where("before + bin_size > bin_room").withColumn("upto", F.col("before") + F.sum("size").over(order))
    return whole.union(last.where("upto <= bin_room").select("document", "copy", "source", "size"))


def _same_document(left: str, right: str) -> Column:
    return F.col("document").eqNullSafe(F.col(left)) & F.col("source").eqNullSafe(F.col(right))


def _sample(left: DataFrame) -> DataFrame:
    """What is taken from ``left`` (``document``, ``copy``, ``source``, ``size``, ``rank``, ``bin``, ``room``): ``d``, ``s`` and the number of ``extra`` copies.

    Each pass takes copies in order up to the first that is too long, and the
    next pass looks for shorter ones.  In the end a source takes one that
    exceeds its room if that leaves it nearer to the target.
    """
    taken = []
    while True:
        now = scratch_table(_take_in_order(left.where("size <= room")), "mix-taken")
        used = now.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("used"))
        known = now.select(F.col("document").alias("d"), F.col("source").alias("s"), F.col("copy").alias("c"))
        rest = left.join(known, _same_document("d", "s") & (F.col("copy") == F.col("c")), "left_anti")
        rest = rest.join(used, F.col("source").eqNullSafe(F.col("of")), "left")
        left = scratch_table(
            rest.withColumn("room", F.col("room") - F.coalesce("used", F.lit(0))).where("size < 2 * room").select(*left.columns), "mix-ranks"
        )
        taken.append(now.select("document", "source"))
        if left.where("size <= room").isEmpty():
            last = left.groupBy("source").agg(F.min_by("document", F.struct("size", "rank", "document")).alias("document"))
            taken.append(last.select("document", "source"))
            return reduce(DataFrame.union, taken).toDF("d", "s").groupBy("d", "s").agg(F.count("*").alias("extra"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2,
    tilt: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """How often each document goes into a mix of sources.

    Returns ``doc_id``, ``document`` (see :func:`document_key`), ``source``,
    ``size`` (words of the text; NULL has none), ``source_size``, ``target`` (of
    its source, in words) and ``copies``, a whole number up to ``most_copies``.
    ``source_targets`` explains the targets.  The expected number of copies rises
    with the size of a document to the power of ``tilt``; with 0 all of a source
    are alike.  Random numbers come from the document's key and ``seed`` and
    nothing else, so reruns agree.  Rows with the same key and source are one
    document and share its copies.  Other columns are ignored.
    """
    sized = scratch_table(documents.select("doc_id", document_key().alias("document"), "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    targets = source_targets(sources, weights, share, most_copies)
    known = documents.sparkSession.createDataFrame(list(targets.items()), "name string, target double")
    known = known.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    plan = scratch_table(_plan(sized, known, most_copies, tilt), "mix-plan")

    expected = F.least(F.col("factor") * F.pow(F.greatest("size", F.lit(1)), F.lit(tilt)), F.lit(float(most_copies)))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", expected)
    placed = scratch_table(placed.withColumn("whole", F.floor("expected")).drop("of", "factor"), "mix-places")
    certain = placed.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    open_ = placed.where(F.col("whole") < int(most_copies)).groupBy("document", "source").agg(
        F.sum("size").alias("size"), F.max(F.col("expected") - F.col("whole")).alias("chance"), F.max("whole").alias("whole"), F.first("target").alias("target")
    )
    random = (F.pmod(F.xxhash64(F.lit(seed), "document"), F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    odds = random / (1 - random) / (F.col("chance") / (1 - F.col("chance")))
    # copies beyond the next one come after all others, for sources that would stay below their target
    more = F.posexplode(F.sequence(F.col("whole") + 1, F.lit(int(most_copies)).cast("long")))
    ranked = open_.join(certain, F.col("source").eqNullSafe(F.col("of"))).select("*", more.alias("later", "copy")).select(
        "document", "copy", "source", "size", (F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0) + F.col("later")).alias("rank"),
        (F.col("target") - F.col("certain")).alias("room"),
    )
    chosen = _sample(scratch_table(ranked.withColumn("bin", F.floor(F.col("rank") * BINS)), "mix-ranks"))
    return placed.join(chosen, _same_document("d", "s"), "left").select(
        "doc_id", "document", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"),
    )
