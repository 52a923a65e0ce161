"""Quality rules learned from labels as an ordered decision list.

Sequential covering grows one rule after another: a conjunction of thresholds
on text statistics that covers many bad documents and few good ones.  Each
rule is pruned on documents that it wasn't grown on.  The list becomes one
conditional expression, so it is applied as fast as any built-in function and
can be read, changed and versioned like other code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.text import SPACE_RUN, SPACES, split_words
from supplylake.session import scratch_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SHARES = [0.0, 0.005, 0.01, 0.02, *(i / 40 for i in range(1, 40)), 0.98, 0.99, 0.995, 1.0]
RATIOS = {  # the statistics that rules may test, as a count over another
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of each document, by ``doc_id``.

    Words stand between ASCII white space.  ``n_repeat_words`` counts the words
    inside any window of five that occurs at least twice in the text, its first
    occurrence included.  ``n_dup_lines`` counts the lines with a word that
    equal an earlier line.  A NULL text has no words.

    Everything stays in the document's own row, so nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    marks = F.regexp_replace(text, rf"[^{SYMBOLS}A-Z\x20\x09-\x0D]+", "")
    rows = documents.select(
        "doc_id", F.length(text).alias("chars"), marks.alias("spaced"), split_words(F.col("text")).alias("words"), full_lines.alias("lines")
    )
    rows = rows.select("*", F.regexp_replace("spaced", SPACE_RUN, "").alias("marks"))
    rows = rows.select("*", F.length(F.regexp_replace("marks", "[A-Z]+", "")).cast("long").alias("n_symbols"))
    rows = rows.select(
        "doc_id",
        (F.col("chars") - F.length("spaced") + F.length("marks")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.length("marks") - F.col("n_symbols")).alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(REPEAT_WINDOW)])
    size = F.size("hashes")
    windows = F.when(
        size >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), size - REPEAT_WINDOW), window)
    ).otherwise(F.array().cast("array<bigint>"))
    counts = ["word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines"]
    rows = rows.select(
        "doc_id", *counts, size.cast("long").alias("n_words"), windows.alias("windows")
    )
    counts.append("n_words")
    sorted_windows = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at")))),
    )
    rows = rows.select("doc_id", *counts, sorted_windows.alias("ordered"))
    beside = lambda i: F.get("ordered", i)["hash"]
    repeated = F.filter("ordered", lambda w, i: w["hash"].eqNullSafe(beside(i - 1)) | w["hash"].eqNullSafe(beside(i + 1)))
    rows = rows.select("doc_id", *counts, F.sort_array(F.transform(repeated, lambda w: w["at"])).alias("starts"))
    reach = F.transform("starts", lambda at, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(REPEAT_WINDOW))))
    covered = F.coalesce(F.aggregate(reach, F.lit(0), lambda total, n: total + n), F.lit(0))
    return rows.select("doc_id", *counts, covered.cast("long").alias("n_repeat_words"))


def fails_base(few: int = 10, most_repeated: int = 20) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < few) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A statistic at least, or else below, a threshold."""

    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = ratio(self.statistic)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


def ratio(statistic: str) -> Column:
    """A ratio of two counts; zero where the second is zero."""
    above, below = RATIOS[statistic]
    return F.coalesce(F.try_divide(F.col(above).cast("double"), F.col(below).cast("double")), F.lit(0.0))


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """Whether all conditions of ``rule`` hold."""
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def reject(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a document, from 1; NULL if none does."""
    if not rules:
        return F.lit(None).cast("int")
    first, *others = rules
    column = F.when(covers(first), 1)
    for number, rule in enumerate(others, 2):
        column = column.when(covers(rule), number)
    return column


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """How much a condition concentrates the bad documents, times how many it keeps."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds worth trying on ``rows``, per statistic; none without rows.

    They are quantiles of all rows and of the bad ones, and the least value
    above zero.  For conditions that ask for less than a threshold, there is
    one just above each quantile of the bad rows too.
    """
    found = rows.agg(
        *[F.percentile_approx(ratio(n), SHARES).alias(n) for n in RATIOS],
        *[F.percentile_approx(F.when(F.col("bad") == 1, ratio(n)), SHARES).alias(f"bad_{n}") for n in RATIOS],
        *[F.min(F.when(ratio(n) > 0, ratio(n))).alias(f"least_{n}") for n in RATIOS],
    ).first()
    cuts = {}
    for name in RATIOS:
        bad, least = found[f"bad_{name}"] or [], found[f"least_{name}"]
        above = [math.nextafter(value, math.inf) for value in bad if value > 0]
        cuts[name] = sorted({*(found[name] or []), *bad, *above, *([] if least is None else [least])})
    return {name: points for name, points in cuts.items() if points}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the greatest gain on labelled ``rows``; their counts per interval are all it collects."""
    reached = lambda name, points: F.size(F.filter(F.array(*map(F.lit, points)), lambda cut: cut <= ratio(name)))
    bins = [
        F.struct(F.lit(name).alias("statistic"), reached(name, points).alias("bin")) for name, points in cuts.items()
    ]
    counted = rows.select("bad", F.explode(F.array(*bins)).alias("in")).groupBy("in.statistic", "in.bin").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")
    ).collect()
    best, most = None, 1e-9
    for name, points in cuts.items():
        mine = {r.bin: (r.bad, r.good) for r in counted if r.statistic == name}
        all_bad, all_good = (sum(x[i] for x in mine.values()) for i in (0, 1))
        low_bad = low_good = 0
        for i, cut in enumerate(points):
            low_bad, low_good = low_bad + mine.get(i, (0, 0))[0], low_good + mine.get(i, (0, 0))[1]
            for at_least, bad, good in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                if (gain := _gain(bad, good, all_bad, all_good)) > most:
                    best, most = Condition(name, at_least, cut), gain
    return best


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The shortest beginning of ``rule`` that tells the classes apart best on ``rows``, and what it covers there."""
    sums = []
    for n in range(1, len(rule) + 1):
        inside = covers(rule[:n])
        sums += [F.sum(F.when(inside, F.col("bad"))), F.sum(F.when(inside, 1 - F.col("bad")))]
    found = [x or 0 for x in rows.agg(*sums).first()]
    worth = lambda n: (found[2 * n] + 1) / (found[2 * n] + found[2 * n + 1] + 2)
    best = max(range(len(rule)), key=lambda n: (worth(n), -n))
    return rule[: best + 1], found[2 * best], found[2 * best + 1]


def learn_rules(statistics: DataFrame, labels: DataFrame, most_conditions: int = 3, precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules that reject bad documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; of several labels the
    least counts).  Two thirds of the labelled documents grow the rules, the
    others prune them.  Learning ends when a rule covers fewer than three bad
    documents of the others or when less than ``precision`` of what it covers
    there is bad; the number of rules has no other limit.  Each step counts all
    labelled documents in one aggregation.  Thresholds are chosen anew for each
    rule from the documents that no rule covers yet, so a rare kind of bad
    document gets its own.  Without labels the list is empty.
    """
    one = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).cast("int").alias("bad"))
    rows = scratch_table(
        statistics.where(~fails_base()).join(one, "doc_id").withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0),
        "labelled-statistics",
    )
    rules: list[Rule] = []
    while True:
        open_ = rows.where(reject(rules).isNull())
        cuts = _thresholds(open_)
        if not cuts:
            break
        rule: Rule = ()
        while len(rule) < most_conditions:
            condition = _best_condition(open_.where("grow").where(covers(rule)), cuts)
            if condition is None or condition in rule:
                break
            rule += (condition,)
        if not rule:
            break
        rule, bad, good = _prune(rule, open_.where("not grow"))
        if bad < 3 or bad < precision * (bad + good):
            break
        rules.append(rule)
    return rules
