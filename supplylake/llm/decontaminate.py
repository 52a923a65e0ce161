"""Finding passages of test sets in training documents by winnowing.

Of every ``WINDOW`` consecutive k-grams of words, the one with the least hash
is kept as a fingerprint.  Two texts that share ``SPAN`` words in a row share
such a window and therefore a fingerprint, so joining the fingerprints of
documents and test items finds every shared passage of that length.  Each
fingerprint carries its place and the ``REACH`` words on either side of it.  A hit
is extended word by word over these, and holds a passage if it grows to ``SPAN``
words.  So no row ever holds a text, and a pair of texts meets only where they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.llm.tokens import byte_classes, hash_tokens, scramble
from supplylake.session import scratch_table

SPAN = 10  # words in a row that count as a shared passage
GRAM = 5
WINDOW = SPAN - GRAM + 1
REACH = SPAN - GRAM  # words beside a fingerprint that a passage around it can need
BESIDE = [f"{side}{i}" for side in ("before", "after") for i in range(REACH)]  # nearest first
WORD_BYTES = byte_classes(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
FILTER_BITS = 24  # the filter of fingerprints has 2**24 bits, 2 MB, whatever the test set's size


def _gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    hashes = np.full(count, length, np.uint64)
    for i in range(length):
        hashes = scramble(hashes + words[i : i + count])
    return hashes


def winnow(grams: np.ndarray) -> np.ndarray:
    """Where a text has its fingerprints, given the hashes of its k-grams.

    A k-gram is kept if it has the least hash of any window that holds it.
    """
    if len(grams) < WINDOW:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1)
    padded = np.concatenate((np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)))
    return np.flatnonzero(grams == np.lib.stride_tricks.sliding_window_view(padded, WINDOW).max(axis=1))


def _prints(words: np.ndarray, grams: np.ndarray, places: np.ndarray, edge: int) -> dict[str, np.ndarray]:
    """Fingerprints at ``places`` with the words beside them; ``edge`` stands for words beyond the text."""
    beyond = np.full(REACH, edge, np.uint64)
    padded = np.concatenate((beyond, words, beyond)).view(np.int64)
    before = [padded[places + REACH - 1 - i] for i in range(REACH)]
    after = [padded[places + REACH + GRAM + i] for i in range(REACH)]
    return {"fingerprint": grams[places].view(np.int64), **dict(zip(BESIDE, before + after))}


def _whole(hashes: np.ndarray) -> dict[str, np.ndarray | int]:
    """Fingerprints of whole short items, which need no words beside them."""
    return {"fingerprint": hashes.view(np.int64), **dict.fromkeys(BESIDE, 0)}


PRINT = "words int, fingerprint long, " + ", ".join(f"{name} long" for name in BESIDE)


def _item_fingerprints(items: DataFrame) -> DataFrame:
    """``item_id`` with its fingerprints; ``words`` is the item's length if below ``SPAN``, else 0.

    An item shorter than a passage has one fingerprint, the hash of all its words.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch.item_id, batch.text):
                words = hash_tokens(text and text.lower(), WORD_BYTES)
                short = len(words) if len(words) < SPAN else 0
                grams = _gram_hashes(words, short or GRAM)
                found = _whole(grams) if short else _prints(words, grams, winnow(grams), edge=1)
                if len(words):
                    yield pd.DataFrame({"item_id": item_id, "words": short, **found}).drop_duplicates()

    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(hashed, f"item_id {items.schema['item_id'].dataType.simpleString()}, {PRINT}")


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """A bit for each possible end of a fingerprint, set if an item has one that ends so."""
    slot = F.col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1)
    words = prints.select(slot.alias("slot")).distinct().groupBy(F.floor(F.col("slot") / 32768).alias("part"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, found in words.agg(F.bitmap_construct_agg(F.col("slot") % 32768)).toLocalIterator():
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _scan(documents: DataFrame, prints: DataFrame) -> DataFrame:
    """Per document a row with ``n_words`` (``words`` is -1), and one for each fingerprint that an item may have, at ``start``."""
    spark = documents.sparkSession
    short = sorted(row.words for row in prints.where("words > 0").select("words").distinct().collect())
    bits = spark.sparkContext.broadcast(_filter_bits(prints))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, mask = bits.value, np.uint64((1 << FILTER_BITS) - 1)

        def in_items(hashes: np.ndarray) -> np.ndarray:
            slots = (hashes & mask).astype(np.int64)
            return (known[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

        for batch in batches:
            counts = []
            for doc_id, digest, text in zip(batch.doc_id, batch.digest, batch.text):
                words = hash_tokens(text and text.lower(), WORD_BYTES)
                counts.append(len(words))
                row = {"doc_id": doc_id, "digest": digest, "n_words": len(words)}
                grams = _gram_hashes(words, GRAM)
                places = winnow(grams)
                places = places[in_items(grams[places])]
                if len(places):
                    yield pd.DataFrame({**row, "start": places, "words": 0, **_prints(words, grams, places, edge=0)})
                for length in short:
                    hashes = _gram_hashes(words, length)
                    places = np.flatnonzero(in_items(hashes))
                    if len(places):
                        yield pd.DataFrame({**row, "start": places, "words": length, **_whole(hashes[places])})
            rest = dict.fromkeys(["start", "fingerprint", *BESIDE], 0)
            yield batch[["doc_id", "digest"]].assign(n_words=counts, words=-1, **rest)

    rows = documents.select("doc_id", "digest", F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(hashed, f"doc_id string, digest long, n_words long, start long, {PRINT}")


def _agreeing(side: str) -> Column:
    """How many words in a row agree on one ``side`` of a fingerprint."""
    differs = lambda i: F.col(f"d.{side}{i}") != F.col(f"i.{side}{i}")
    agreeing = F.when(differs(0), 0)
    for i in range(1, REACH):
        agreeing = agreeing.when(differs(i), i)
    return agreeing.otherwise(REACH)


def _passages(scanned: DataFrame, prints: DataFrame) -> DataFrame:
    """Each hit of an item that grows to a passage: the document, ``item_id``, ``start`` and ``end``."""
    hits = scanned.where("words >= 0").alias("d").join(
        prints.alias("i"), (F.col("d.words") == F.col("i.words")) & (F.col("d.fingerprint") == F.col("i.fingerprint"))
    )
    whole = F.col("d.words") > 0
    grown = hits.select(
        "d.doc_id", "d.digest", "i.item_id",
        F.when(whole, F.col("start")).otherwise(F.col("start") - _agreeing("before")).alias("start"),
        F.when(whole, F.col("start") + F.col("d.words")).otherwise(F.col("start") + GRAM + _agreeing("after")).alias("end"),
        whole.alias("whole"),
    )
    return grown.where(F.col("whole") | (F.col("end") - F.col("start") >= SPAN)).drop("whole").distinct()


def _merged_spans(passages: DataFrame) -> DataFrame:
    """Per document the stretches that its passages cover, in order."""
    key = ["doc_id", "digest"]
    by_start = Window.partitionBy(*key).orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = passages.select(*key, "start", "end").distinct().withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)))
    numbered = apart.withColumn("stretch", F.count_if("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = numbered.groupBy(*key, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return stretches.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of ``documents`` stand in passages of test ``items``.

    Texts are compared by their words: runs of digits, letters and characters
    above ASCII, with A-Z lowered.  A passage is ``SPAN`` consecutive words of
    an item, or a whole item that has fewer.  Returns per document ``doc_id``,
    ``n_words``, ``spans`` (start and end of each stretch of hit words, which
    don't touch) and ``items`` (ids of the items hit, sorted as strings).

    A NULL or empty text has no words and holds no passage; an item without
    words is in no document.  An item without ``item_id`` counts for ``spans``
    but has no id to list in ``items``.  Rows that repeat a ``doc_id`` are each returned.
    A document without ``doc_id`` is looked at under that NULL like any other.
    Other columns are ignored.  Words are compared by 64-bit hashes, of which ten in a row must agree.
    """
    named = items.where("text is not null").select(F.col("item_id").cast("string").alias("name"), "text").distinct()
    items = named.select(F.xxhash64("name", "text").alias("item_id"), "name", "text")
    id_type = documents.schema["doc_id"].dataType
    documents = documents.select(  # ids as text, since pandas would round large numbers beside NULLs
        F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("digest"), "text"
    )
    prints = scratch_table(_item_fingerprints(items), "item-fingerprints")
    scanned = scratch_table(_scan(documents, prints), "document-fingerprints")
    passages = scratch_table(_passages(scanned, prints), "passages")

    key = ["doc_id", "digest"]
    names = passages.select(*key, "item_id").distinct().join(items.select("item_id", "name"), "item_id")
    names = names.groupBy(*key).agg(F.sort_array(F.collect_set("name")).alias("items"))
    spans = _merged_spans(passages)
    same = lambda hit: F.col("d.doc_id").eqNullSafe(F.col(f"{hit}.doc_id")) & (F.col("d.digest") == F.col(f"{hit}.digest"))
    found = scanned.where("words = -1").alias("d").join(spans.alias("s"), same("s"), "left")
    found = found.join(names.alias("n"), same("n"), "left")
    return found.select(
        F.col("d.doc_id").cast(id_type).alias("doc_id"),
        "n_words",
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
