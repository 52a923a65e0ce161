"""Removing lines that many documents share.

Hashes of all long lines lie in sorted runs on several levels, each with the
number of documents that hold the line.  A new batch of documents is anti-joined
with the lines that the runs know to be shared, and the rest is added as a new
run on the lowest level.  When a level is full, its runs are merged into one on
the next level, adding up their numbers.  So ``n`` batches leave a number of
runs that grows with the logarithm of ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.llm.text import SPACES, lower_ascii
from supplylake.session import scratch_folder, scratch_table

RUN = "h1 long, h2 long, holders long, doc_id long"
KEY = ["h1", "h2"]


class LineRuns:
    """Levelled sorted runs of line hashes, each with its ``holders`` and the document that keeps the line.

    A line is shared once ``min_documents`` hold it.  No document may come in
    two batches.
    """

    def __init__(self, spark: SparkSession, folder: str, per_level: int = 3, min_documents: int = 1):
        self.spark, self.folder, self.per_level, self.min_documents = spark, folder, per_level, min_documents
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{self.written}"
        rows.select("h1", "h2", "holders", "doc_id").sortWithinPartitions(*KEY).write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.per_level:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)

    def _read(self) -> DataFrame:
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema(RUN).parquet(*paths) if paths else self.spark.createDataFrame([], RUN)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._added_up(self.spark.read.schema(RUN).parquet(*paths))

    def _added_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.sum("holders").alias("holders"), F.max("doc_id").alias("doc_id"))

    def kept(self) -> DataFrame:
        """Every shared line seen so far (``h1``, ``h2``) with the ``doc_id`` that keeps it."""
        return self._added_up(self._read()).where(F.col("holders") >= self.min_documents).select(*KEY, "doc_id")

    def add(self, lines: DataFrame) -> None:
        """Take a batch of lines (``h1``, ``h2``, ``doc_id``).

        A line is kept by the largest ``doc_id`` that has it.  If a run counts
        it as shared already, it stays with its document and the batch adds
        nothing to it.
        """
        holders = lines.groupBy(*KEY, "doc_id").agg(F.lit(1).cast("long").alias("holders"))
        shared = self._read().where(F.col("holders") >= self.min_documents).select(*KEY)
        self._write(self._added_up(holders).join(shared, KEY, "left_anti"), 0)


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """The lines long enough to compare: document, position in it and 128 bits of hash."""
    lowered = F.split(lower_ascii(F.coalesce("text", F.lit(""))), "\n")
    lines = documents.select("doc_id", F.posexplode(lowered).alias("position", "line"))
    key = F.btrim("line", F.lit(SPACES))
    keys = lines.select("doc_id", "position", key.alias("key")).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted 0-based positions ``dropped``: the stretches between them, joined."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    start = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
    return F.flatten(F.transform(ends, lambda end, i: F.slice(lines, start(i) + 1, end - start(i))))


def shared_line_positions(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Where documents hold lines that another document keeps: ``doc_id`` and sorted positions ``dropped``.

    Documents enter the runs in ``batches`` of descending ``doc_id``, so the first
    batch that holds a line has the document that keeps it.  The keys of shared
    lines are stored before lines are joined with them: Spark can then split a
    line that very many documents hold over tasks.
    """
    spark = documents.sparkSession
    lines = scratch_table(_lines(documents.where("doc_id is not null"), min_chars), "long-lines")
    runs = LineRuns(spark, scratch_folder(spark, "line-runs"), min_documents=min_documents)
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts), reverse=True), None]
    for above, least in zip(bounds, bounds[1:]):
        inside = F.lit(True) if least is None else F.col("doc_id") >= least
        runs.add(lines.where(inside if above is None else inside & (F.col("doc_id") < above)))

    owners = scratch_table(runs.kept().withColumnRenamed("doc_id", "owner"), "shared-keys")
    spare = lines.join(owners, KEY).where("doc_id <> owner")
    return spare.groupBy("doc_id").agg(F.sort_array(F.collect_set("position")).alias("dropped"))


def drop_shared_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """``documents`` without lines that at least ``min_documents`` of them hold.

    Lines are compared with white space stripped at both ends and A-Z lowered;
    those of fewer than ``min_chars`` characters always stay.  A shared line
    stays in the largest ``doc_id`` that holds it, each time it stands there,
    and goes from all others.  The other lines keep their order and their text.

    Returns ``document`` (the row as it came, with all its columns), its new
    ``text``, ``n_lines`` (before dropping) and ``n_dropped``.  A NULL or empty
    text is one empty line and stays as it is.  Rows that repeat a ``doc_id``
    count as one document; a row without one loses nothing.
    """
    dropped = shared_line_positions(documents, min_chars, min_documents, batches).toDF("of_document", "dropped")
    rows = documents.select(F.struct("*").alias("document")).join(
        dropped, F.col("document.doc_id") == F.col("of_document"), "left"
    )
    lines = F.split(F.coalesce("document.text", F.lit("")), "\n")
    rows = rows.select("document", "dropped", lines.alias("lines"))
    rest = F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    return rows.select(
        "document",
        F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(rest).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
