"""Micro-batches that hand their results on to each other.

What a stream must remember for good, such as event ids, lies in Spark's state
store.  What it needs for a while, such as windows that are still open, each
batch takes from the one before and writes again without what is finished.  So
the cost of a batch follows its rows and the open windows, not the history.

Every batch writes to folders of its own number.  One that runs again after a
failure replaces them, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

CLOCK = "newest long"
END_OF_TIME = 253_402_300_799_000_000  # microseconds at the end of the year 9999
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def no_rows(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Batch:
    """One micro-batch of the stream that works in ``folder``.

    ``before`` and ``now`` are the newest arrival up to the previous and up to
    this batch, in microseconds; ``before`` is None in the first.
    """

    spark: SparkSession
    folder: str
    number: int
    before: int | None = None
    now: int | None = None

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store this batch's part of ``table`` and return it as stored."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={self.number}")
        return self._part(table, rows.schema, self.number)

    def previous(self, table: str, schema: str | StructType) -> DataFrame:
        """What the batch before wrote to ``table``."""
        return self._part(table, schema, self.number - 1) if self.number else no_rows(self.spark, schema)

    def _part(self, table: str, schema: str | StructType, number: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}/batch={number}")

    def set_clock(self, newest: int | None) -> None:
        """Store the newest arrival up to this batch for the next one."""
        self.write("clock", self.spark.createDataFrame([(newest,)], CLOCK))

    def passed(self, time: Column) -> Column:
        """Whether arrivals have reached ``time``."""
        return F.unix_micros(time) <= F.lit(self.now)

    def passed_before(self, time: Column) -> Column:
        """Whether arrivals had reached ``time`` before this batch."""
        return F.lit(False) if self.before is None else F.unix_micros(time) <= F.lit(self.before)


Step = Callable[[Batch, DataFrame], None]


def single_pass(step: Step) -> Step:
    """Mark a step that computes its rows once and asks for no times, so that they need not be stored for it first."""
    step.single_pass = True
    return step


def read_batches(spark: SparkSession, folder: str, table: str, schema: str | StructType) -> DataFrame:
    """What all batches have written to ``table``, with the number of each row's ``batch``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema))
    return spark.read.schema(fields.add("batch", "long")).parquet(f"{folder}/{table}")


def _last_batch(spark: SparkSession, folder: str) -> tuple[int, int | None]:
    """The number of the stream's last batch and the newest arrival up to it."""
    try:
        clock = read_batches(spark, folder, "clock", CLOCK)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    last = clock.where("newest is null or newest < %d" % END_OF_TIME).orderBy(F.desc("batch")).first()
    return (last.batch, last.newest) if last else (-1, None)


def _take(batch: Batch, step: Step, rows: DataFrame) -> None:
    step(batch, rows)
    batch.set_clock(batch.now)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    old = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_batches(
    stream: DataFrame,
    folder: str,
    step: Step,
    arrival: str = "received_ts",
    once: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Call ``step(batch, rows)`` for each micro-batch of ``stream``.

    ``arrival`` is the column with the time at which a row came in.  If the
    stream aggregates, the rows of a batch are the groups that it changed.
    Progress and results lie under ``folder``.  With ``once`` the query works
    through everything landed so far and stops, else it keeps running.
    """

    def run(rows: DataFrame, number: int) -> None:
        spark = rows.sparkSession
        batch = Batch(spark, folder, number)
        clock = batch.previous("clock", CLOCK).first()
        before = clock and clock.newest
        seen = Observation()
        rows = rows.observe(seen, F.max(F.unix_micros(arrival)).alias("newest"))
        now = lambda: max((t for t in (before, seen.get["newest"]) if t is not None), default=None)
        if getattr(step, "single_pass", False):
            step(batch, rows)
            batch.set_clock(now())
        else:  # stored first, since each look at the rows of an aggregating stream would aggregate again
            stored = batch.write("arrived", rows)
            _take(Batch(spark, folder, number, before, now()), step, stored)

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").outputMode("update").foreachBatch(run)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)
    with _settings(stream.sparkSession, STATE_ON_DISK):
        query = writer.start()
    if once:
        query.awaitTermination()
    return query


def end_feed(stream: DataFrame, folder: str, step: Step) -> None:
    """Finish what waits for later arrivals, once no more will come.

    This adds one batch without rows.  If files land after all, the next batch
    of the stream replaces it.
    """
    spark = stream.sparkSession
    last, newest = _last_batch(spark, folder)
    _take(Batch(spark, folder, last + 1, newest, END_OF_TIME), step, no_rows(spark, stream.schema))
