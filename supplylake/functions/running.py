"""Running totals whose groups may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_BEFORE = (Window.unboundedPreceding, -1)


def _same(names: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names])


def fold_before(
    rows: DataFrame,
    keys: Sequence[str],
    part: str,
    order: Sequence[str],
    values: Sequence[str],
    fold: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """``rows`` with ``<value>_before`` for each value: its ``fold`` over rows of the same ``keys`` earlier in ``order``.

    ``part`` is a column that rises with ``order``, such as the day of a time.
    Only rows of one part are sorted together; whole earlier parts are folded
    first and then ``combine``d with the rest.  NULL equals NULL in keys and parts.
    """
    split = [*keys, part]
    totals = rows.groupBy(*split).agg(*[fold(value).alias(f"_total_{value}") for value in values])
    earlier_parts = Window.partitionBy(*keys).orderBy(part).rowsBetween(*ALL_BEFORE)
    offsets = totals.select(
        *[F.col(name).alias(f"_{name}") for name in split],
        *[fold(f"_total_{value}").over(earlier_parts).alias(f"_offset_{value}") for value in values],
    )
    within = Window.partitionBy(*split).orderBy(*order).rowsBetween(*ALL_BEFORE)
    placed = rows.select("*", *[fold(value).over(within).alias(f"_within_{value}") for value in values])
    before = [combine(F.col(f"_within_{v}"), F.col(f"_offset_{v}")).alias(f"{v}_before") for v in values]
    return placed.join(offsets, _same(split)).select(*rows.columns, *before)


def add_totals(one: Column, other: Column) -> Column:
    """The sum of two totals, where a missing one counts as 0."""
    return F.coalesce(one, F.lit(0)) + F.coalesce(other, F.lit(0))


def total_before(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows, as ``fold_before`` finds it."""
    return fold_before(rows, keys, part, order, [value], F.sum, add_totals).withColumnRenamed(f"{value}_before", "before")


def count_within(spans: DataFrame, marks: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """``spans`` with the number of ``marks`` of the same ``key`` whose ``ts`` is in [``start``, ``end``).

    A span asks each day that it touches for the marks before its end or
    midnight, and its first day for those before its start.  So it never meets
    marks one by one, and only one day of a key is sorted together.  Rows of
    ``spans`` must differ.  One without key, start or end, or that ends before
    it starts, has no marks.
    """
    ask = lambda day, ts, sign: F.struct(day.alias("day"), ts.alias("ts"), F.lit(sign).alias("sign"))
    midnight = lambda day: F.date_add(day, 1).cast("timestamp")
    days = F.sequence(F.to_date(start), F.to_date(end))
    until = F.transform(days, lambda day: ask(day, F.least(F.col(end), midnight(day)), 1))
    # spans without marks need no day of their own, so any will do that spreads them
    nothing = ask(F.date_from_unix_date(F.pmod(F.hash(*spans.columns), F.lit(10_000))), F.lit(None).cast("timestamp"), 0)
    asked = F.when(
        F.col(key).isNotNull() & (F.col(start) <= F.col(end)),
        F.concat(F.array(ask(F.to_date(start), F.col(start), -1)), until),
    ).otherwise(F.array(nothing))
    asked = spans.select(key, F.struct(*spans.columns).alias("span"), F.inline(asked)).withColumn("n", F.lit(0))
    counted = marks.where(F.col(key).isNotNull() & F.col("ts").isNotNull()).select(
        key, F.to_date("ts").alias("day"), "ts", F.lit(1).alias("n")
    )
    # at one time spans sort before marks, whose number is above 0
    before = Window.partitionBy(key, "day").orderBy("ts", "n").rowsBetween(*ALL_BEFORE)
    placed = asked.unionByName(counted, allowMissingColumns=True).withColumn("before", F.sum("n").over(before))
    found = placed.where(F.col("span").isNotNull()).groupBy("span").agg(F.sum(F.col("sign") * F.col("before")).alias("n"))
    return found.select("span.*", F.coalesce("n", F.lit(0)).cast("bigint").alias(name))
