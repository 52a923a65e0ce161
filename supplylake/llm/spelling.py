"""Spelling variants: words of a corpus that are one edit apart.

A word is cut into two disjoint chunks.  One edit changes at most one of them,
so the other stands in the variant too, moved by one place at most.  Each word
is listed by its two chunks on one side of a join and by the positional grams
that such chunks can be on the other.  Pairs that share one are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.text import lower_ascii
from supplylake.session import scratch_table

LETTERS = r"[A-Za-zÀ-ÿ]+"


def corpus_words(documents: DataFrame) -> DataFrame:
    """Every run of letters in the texts of ``documents``: ``doc_id``, ``word`` with A-Z lowered; a NULL text has none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def _chunks(word: Column, length: Column) -> Column:
    """The two halves of ``word``, the second marked by the side it stands on."""
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(length.alias("of"), F.lit(False).alias("tail"), F.substring(word, F.lit(1), half).alias("gram")),
        F.struct(length.alias("of"), F.lit(True).alias("tail"), F.substring(word, half + 1, length).alias("gram")),
    )


def _grams(word: Column, length: Column) -> Column:
    """The grams of ``word`` that can be a chunk of a word whose length differs by one at most.

    A first chunk keeps its place; a second one moves with the end of the word.
    """
    grams = []
    for change in (-1, 0, 1):
        of = length + change
        half = F.floor(of / 2).cast("int")
        grams += [
            F.struct(of.alias("of"), F.lit(False).alias("tail"), F.substring(word, F.lit(1), half).alias("gram")),
            F.struct(of.alias("of"), F.lit(True).alias("tail"), F.substring(word, half - change + 1, length).alias("gram")),
        ]
    return F.array(*grams)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (distinct ``word``, with its count ``n``) that one edit turns into each other: ``word``, ``near``, ``near_n``."""
    length = F.length("word")
    left = words.select("word", F.inline(_chunks(F.col("word"), length)))
    right = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(_grams(F.col("word"), length)))
    # a pair that shares both chunks is kept with the first only
    first = F.col("tail") & F.col("near").startswith(F.substring("word", F.lit(1), F.floor(F.col("of") / 2).cast("int")))
    one_edit = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return left.join(right, ["of", "tail", "gram"]).where(one_edit & ~first).select("word", "near", "near_n")


def follow_forms(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``form``) with ``root``: where following forms from a word ends.

    Each round doubles the number of forms that are followed at once.
    """
    steps = scratch_table(words.where("form is not null").select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = scratch_table(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        steps = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Groups the spellings of each word; ``words`` has one ``word`` per occurrence.

    Only words of at least ``min_length`` code points that occur at least
    ``min_count`` times take part; NULL is no word.  Returns per word its count
    ``n``, the number ``n_near`` of words one edit away, its ``form`` (the most
    frequent of these, if at least ``factor`` times as frequent as the word; of
    equal ones the first in code point order), that word's count ``form_n`` and
    the ``root`` to which forms lead.  An empty table gives an empty result.
    Other columns are ignored.
    """
    if min_length < 4:
        raise ValueError("chunks of words under four letters are too short to find pairs by")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = scratch_table(counted, "words")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best"))
    known = counted.join(near, "word", "left")
    better = -F.col("best.order") >= factor * F.col("n")
    formed = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"), F.when(better, -F.col("best.order")).alias("form_n"),
    )
    return follow_forms(scratch_table(formed, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
