"""Sources and sinks of the lake: landing CSV, dated bronze copies,
partitioned Parquet tables, SQL views and tables, CSV and JSON-lines files,
and parallel JDBC extracts.

Writers never rely on session-wide write settings: each passes its overwrite
mode as a write option, so concurrent jobs in one session do not interfere.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Sequence

from py4j.java_gateway import is_instance_of
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylake.sources.feeds import GOLD_INVENTORY_HEALTH_SCHEMA, Feed

# NULL is written as \N so that an empty string survives a CSV round trip as
# an empty string (a bare empty field would read back as NULL).  A text that
# is itself \N, or more backslashes and an N, gets one more backslash.
CSV_NULL = "\\N"
ROWS_PER_FILE = 1_000_000  # a file with line breaks in values can't be split between tasks

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_text_writer(df: DataFrame) -> DataFrameWriter:
    """A CSV writer for text columns that keeps every value exactly."""
    text = {f.name: F.regexp_replace(f.name, r"^(\\+N)$", r"\\$1") for f in df.schema if f.dataType == T.StringType()}
    return (
        df.withColumns(text)
        .write.mode("overwrite")
        .options(**_CSV_TEXT_OPTIONS)
        .option("nullValue", CSV_NULL)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )


def csv_text_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by ``csv_text_writer``; a header that names other columns fails."""
    rows = (
        spark.read.schema(schema)
        .options(**_CSV_TEXT_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", CSV_NULL)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return rows.withColumns(
        {f.name: F.regexp_replace(f.name, r"^\\(\\+N)$", "$1") for f in schema if f.dataType == T.StringType()}
    )


# Stands for an empty text while a file is read, so that it differs from NULL.
# Unicode reserves this code point: no text holds it.
_EMPTY = "\uffff"
QUARANTINE = T.StructType().add("malformed_line", "string").add("fields_read", T.ArrayType(T.StringType())).add("landed_file", "string").add("ingest_date", "date")


def landed_lines(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Landed header CSV as text, one row per line, malformed ones included.

    A bare empty field is NULL, a quoted one an empty text.  A line with more or
    fewer fields than the header is malformed: ``malformed_line`` holds its
    exact text, and its fields are not to be used.  A header with other names
    or another order fails.  ``landed_file`` is the line's file.
    """
    columns = feed.text_schema.add("malformed_line", "string").add("ingest_date", "date")
    rows = (
        spark.read.schema(columns)
        .options(**_CSV_TEXT_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "malformed_line")
        .csv(path)
    )
    texts = {c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in feed.text_columns}
    return rows.select("*", F.col("_metadata.file_path").alias("landed_file")).withColumns(texts)


def load_landed_lines(
    spark: SparkSession, landing_root: str, bronze_root: str, quarantine_root: str, feed: Feed, days: Sequence[dt.date] | None = None
) -> dict[dt.date, int]:
    """Load landed files although some lines are malformed; returns the lines read per ingest day.

    Well-formed lines go to the bronze copy of their day and malformed ones to
    quarantine, with their file.  Loading a day again replaces both.  ``days``
    limits the load.  The lines are counted by the tasks that load them, each of
    which writes what it reads.
    """
    path = feed.landing_path(landing_root)
    lines = landed_lines(spark, path, feed)
    landed = {dt.date.fromisoformat(day) for file in lines.inputFiles() for day in re.findall(r"/ingest_date=([^/]+)/", file)}
    loaded = sorted(landed if days is None else landed & set(days))
    if not loaded:
        return {}
    lines = lines.where(F.col("ingest_date").isin(loaded))
    well_formed = F.col("malformed_line").isNull()
    days_of = lambda rows: F.collect_set(F.when(rows, F.col("ingest_date")))
    seen = Observation()
    counted = lines.observe(
        seen,
        *[F.count_if(F.col("ingest_date") == F.lit(day)).alias(f"read {n}") for n, day in enumerate(loaded)],
        days_of(well_formed).alias("good"),
        days_of(~well_formed).alias("bad"),
    )
    bronze_dated_copy(counted.where(well_formed), bronze_root, feed, rebalance=False)
    for day in set(loaded).difference(seen.get["good"]):  # no row would replace this day's earlier copy
        csv_text_writer(spark.createDataFrame([], feed.text_schema)).csv(f"{feed.bronze_path(bronze_root)}/ingest_date={day}")

    # one row per day without a line makes sure that each day is replaced
    marks = spark.createDataFrame([(None, None, None, day) for day in loaded], QUARANTINE)
    bad = lines.where(F.col("ingest_date").isin(seen.get["bad"]) & ~well_formed)  # days without such lines aren't read again
    bad = bad.withColumn("fields_read", F.array(*feed.text_columns)).select(*QUARANTINE.fieldNames()).union(marks)
    writer = bad.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("ingest_date").parquet(feed.bronze_path(quarantine_root))
    return {day: seen.get[f"read {n}"] for n, day in enumerate(loaded)}


def quarantined_lines(spark: SparkSession, quarantine_root: str, feed: Feed) -> DataFrame:
    """The malformed lines of a feed with their file, their ingest day and the fields as far as they could be read."""
    return read_partitioned(spark, feed.bronze_path(quarantine_root), QUARANTINE).where("malformed_line is not null")


def recovered_lines(spark: SparkSession, bronze_root: str, quarantine_root: str, feed: Feed) -> DataFrame:
    """Every loaded line of a feed: its ``fields`` from bronze, or its ``malformed_line`` from quarantine."""
    good = bronze_glob_scan(spark, bronze_root, feed).select("ingest_date", F.array(*feed.text_columns).alias("fields"))
    bad = quarantined_lines(spark, quarantine_root, feed).select("ingest_date", "malformed_line")
    return good.unionByName(bad, allowMissingColumns=True).select(F.lit(feed.name).alias("feed"), "ingest_date", "fields", "malformed_line")


def _is_io_failure(error: Exception) -> bool:
    """Whether storage failed, here or in the JVM, so that another try can help."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if is_instance_of(SparkContext._gateway, cause, "java.io.IOException"):
            return True
        cause = cause.getCause()
    return isinstance(error, OSError)


def _with_retry(action, retries: int, wait_seconds: float):
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception as error:
            if attempt == retries or not _is_io_failure(error):
                raise
            time.sleep(wait_seconds)


def bronze_dated_copy(
    df: DataFrame,
    bronze_root: str,
    feed: Feed,
    ingest_date=None,
    retries: int = 1,
    retry_wait_seconds: float = 30.0,
    rebalance: bool = True,
) -> str:
    """Copy landed text rows unchanged into the bronze folder of their ingest day.

    ``df`` holds the feed's text columns and either an ``ingest_date`` column
    or an explicit ``ingest_date``.  Each day is one ``ingest_date=YYYY-MM-DD``
    folder; a rerun replaces only the days present in ``df`` (dynamic
    partition overwrite), so earlier days are untouched.  A failed copy is
    retried ``retries`` times.  Without ``rebalance`` each task writes the rows
    that it read.  Returns the feed's bronze folder.
    """
    if ingest_date is not None:
        df = df.withColumn("ingest_date", F.lit(ingest_date).cast("date"))
    path = feed.bronze_path(bronze_root)
    out = df.select(*feed.text_columns, F.col("ingest_date").cast("date"))
    writer = (
        csv_text_writer(out.hint("rebalance", "ingest_date") if rebalance else out)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
    )
    _with_retry(lambda: writer.csv(path), retries, retry_wait_seconds)
    return path


def ingest_landing(
    spark: SparkSession,
    landing_root: str,
    bronze_root: str,
    feed: Feed,
    days: Sequence | None = None,
    retries: int = 1,
    retry_wait_seconds: float = 30.0,
) -> str:
    """Copy landed files of a feed into bronze, one dated copy per ingest day.

    Landing files are header CSV under ``ingest_date=YYYY-MM-DD`` folders of
    the feed's landing path; they are read as text with the feed's explicit
    schema (no type inference) and their headers are checked against it.
    ``days`` limits the run to some ingest days (the hourly schedule passes
    the current day); the folder filter prunes the scan to those days.  Each
    day present replaces that day's bronze copy and leaves other days alone,
    so a rerun gives the same bronze as one run.  Returns the bronze folder.
    """
    landed = csv_text_read(spark, feed.landing_path(landing_root), feed.bronze_schema)
    if days is not None:
        landed = landed.where(F.col("ingest_date").isin(list(days)))
    return bronze_dated_copy(landed, bronze_root, feed, retries=retries, retry_wait_seconds=retry_wait_seconds)


def bronze_glob_scan(spark: SparkSession, bronze_root: str, feed: Feed) -> DataFrame:
    """All bronze days of a feed as one text table, with ``ingest_date``.

    Every stored row is returned, repeats included.  Files are read with an
    explicit text schema and their headers are checked against it, so a copy
    with reordered columns fails instead of swapping values.
    """
    return csv_text_read(spark, feed.bronze_path(bronze_root), feed.bronze_schema).select(*feed.text_columns, "ingest_date")


def source_file(feed: Feed) -> Column:
    """The name of a bronze row's file, one per ingest day, into however many pieces the store splits it."""
    day = F.date_format("ingest_date", "yyyy/MM/dd")
    return F.concat(F.lit(f"{feed.system}/{feed.name}/"), day, F.lit(f"/{feed.name}.csv"))


def partitioned_parquet_overwrite(df: DataFrame, path: str, *by: str) -> str:
    """Replace a whole table with Parquet partitioned by ``by``.

    Partitions absent from ``df`` disappear.  Rows are rebalanced on the
    partition column first, so each partition gets few, evenly sized files
    and a skewed date is split across tasks.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def gold_serving_view(
    spark: SparkSession,
    path: str,
    name: str,
    schema: T.StructType = GOLD_INVENTORY_HEALTH_SCHEMA,
) -> DataFrame:
    """Create or replace a temporary view over a gold table root.

    The table root is read, not its leaf files, so the partition column is
    restored from the folder names; the view fixes column order and types.
    """
    df = read_partitioned(spark, path, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType = GOLD_INVENTORY_HEALTH_SCHEMA,
    partition_by: str = "snapshot_date",
) -> DataFrame:
    """Register a lake folder as a partitioned SQL table and discover its partitions.

    An earlier registration is dropped first (the data stays, the table is
    external), so a rerun shows the folder's current partitions only.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY (`{partition_by}`) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.fieldNames())


def _existing_partitions(spark: SparkSession, path: str, partition_by: str, values: Sequence) -> list[str]:
    """The folders that a table has for these partition values (dates, numbers or NULL)."""
    folders = [f"{path}/{partition_by}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return [folder for folder in folders if files.exists(hadoop(folder))]


def incremental_partition_load(
    spark: SparkSession, batch: DataFrame, path: str, merge, partition_by: str, schema: T.StructType
) -> None:
    """Upsert a batch into a partitioned table, rewriting only touched partitions.

    The batch is merged with the table's current rows of the partitions it
    touches; no other folder is listed or read.  Dynamic overwrite writes the
    merged rows to a staging folder of its own and replaces these partitions
    only once all are complete, so the old rows can be read until then and a
    failed load changes nothing.  ``merge`` is an idempotent function of the
    union, so replaying a batch changes nothing either.  Assumes a single
    writer per table.
    """
    batch = batch.select(*schema.fieldNames())
    touched = [row[0] for row in batch.select(partition_by).distinct().collect()]
    if folders := _existing_partitions(spark, path, partition_by, touched):
        current = spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
        batch = current.unionByName(batch)
    (
        merge(batch)
        .hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def csv_export(df: DataFrame, path: str, columns: Sequence[str]) -> str:
    """Write UTF-8 header CSV in a fixed column order; quotes are doubled."""
    (
        df.select(*columns)
        .write.mode("overwrite")
        .options(**_CSV_TEXT_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    return path


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by ``csv_export`` with an explicit schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_TEXT_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Timestamps in JSON lines: ISO-8601 with microseconds and a UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def jsonl_write(df: DataFrame, path: str) -> str:
    """Write one JSON object per line; timestamps keep microseconds and zone."""
    (
        df.write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def jsonl_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def jdbc_ingest(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Extract a relational table in parallel, split into ranges of ``split_by``.

    Each of ``num_partitions`` tasks reads one range; filters and column
    selections applied afterwards are pushed into the database query.
    """
    return spark.read.jdbc(
        url,
        table,
        column=split_by,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


# Reference SQL (DuckDB, raw tables as views): the JSON-lines round trip
# returns the shipment events unchanged, timestamps in UTC.
SHIPMENT_EVENTS_ROUND_TRIP_SQL = """
SELECT event_id, shipment_id, event_ts AT TIME ZONE 'UTC' AS event_ts, status, lat, lon,
       received_ts AT TIME ZONE 'UTC' AS received_ts
FROM shipment_events
"""
