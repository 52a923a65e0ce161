"""Structured Streaming jobs over landed shipment-event files.

Events land as JSON-lines files, one object per event, in arrival
(``received_ts``) order.  Every job reads new files with an explicit schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Whether an event is late depends on that event alone: an event dated
far ahead never makes later ones late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supplylake.functions.parse import clean_code
from supplylake.sources.feeds import SHIPMENT_EVENT_SCHEMA
from supplylake.sources.lake import JSON_TIMESTAMP_FORMAT
from supplylake.streaming.batches import Batch, Step, read_batches, single_pass

EVENT_COLUMNS = SHIPMENT_EVENT_SCHEMA.fieldNames()
DELAY = "6 hours"


def read_event_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New JSON-lines event files under ``landing_path`` as a stream, oldest file first."""
    reader = (
        spark.readStream.schema(SHIPMENT_EVENT_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_path)


def run_to_sink(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    name: str | None = None,
    once: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append a stream to a Parquet file sink with a checkpoint.

    With ``once`` the query processes everything landed so far and stops
    (a scheduled run); otherwise it keeps running on a fixed interval.  The
    file sink records each committed batch, so a batch replayed after a
    failure is written once.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def file_ingest(events: DataFrame) -> DataFrame:
    """Raw event rows, unchanged: every landed row once, repeats and late rows included."""
    return events.select(*EVENT_COLUMNS)


def on_time(rows: DataFrame, event_time: str, delay: str) -> DataFrame:
    """Rows that arrived at most ``delay`` after their time."""
    return rows.where(F.col("received_ts") <= F.col(event_time) + F.expr(f"INTERVAL {delay}"))


TIES = ["event_ts", "shipment_id", "status", "lat", "lon"]


def seen_events(events: DataFrame) -> DataFrame:
    """On-time events by id, as state that Spark keeps for the whole stream, however late an id returns.

    Of each id the ``first`` received copy counts; of equally early ones the
    greatest by its time, then shipment, status and position, NULL being least.
    ``received_ts`` is the arrival of its newest copy.
    """
    timed = on_time(events, "event_ts", DELAY).withColumn("batch_ts", F.current_timestamp())
    order = F.struct((-F.unix_micros("received_ts")).alias("age"), *TIES)
    return timed.groupBy("event_id").agg(
        F.max(order).alias("first"),
        F.max("received_ts").alias("received_ts"),
        (F.min("batch_ts") == F.max("batch_ts")).alias("is_new"),
    )


SEEN_EVENTS = StructType(list(SHIPMENT_EVENT_SCHEMA)).add("waits", "boolean")


def dedupe_events(batch: Batch, changed: DataFrame) -> DataFrame:
    """Store each event of ``seen_events`` once, as soon as no equally early copy can follow.

    An event received at the same time as the newest one ``waits`` for the next batch.
    """
    waiting = batch.previous("waiting_events", SHIPMENT_EVENT_SCHEMA)
    received = F.timestamp_micros(-F.col("first.age")).alias("received_ts")
    current = changed.select("is_new", "event_id", *[f"first.{c}" for c in TIES], received)
    waited = waiting.select("event_id", F.lit(True).alias("waited"))
    fresh = current.join(waited, "event_id", "left").where("is_new or waited").select(*EVENT_COLUMNS)
    unchanged = waiting.join(changed.where("not is_new").select("event_id"), "event_id", "left_anti")
    known = fresh.unionByName(unchanged).withColumn("waits", F.unix_micros("received_ts") >= F.lit(batch.now))
    stored = batch.write("events", known)
    batch.write("waiting_events", stored.where("waits").select(*EVENT_COLUMNS))
    return stored.where("not waits").select(*EVENT_COLUMNS)


def store_first_copies(batch: Batch, changed: DataFrame) -> None:
    """The step of a stream whose only result is :func:`deduped_events`."""
    dedupe_events(batch, changed)


def deduped_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events that a stream over ``seen_events`` has stored so far, each once."""
    stored = read_batches(spark, folder, "events", SEEN_EVENTS)
    return stored.where("waits is not true").select(*EVENT_COLUMNS)  # older batches stored no waiting events, and no mark


def shipment_carriers(shipments: DataFrame) -> DataFrame:
    """Carrier per shipment id from conformed shipments: the greatest if copies differ."""
    return shipments.groupBy("shipment_id").agg(F.max(clean_code("carrier")).alias("carrier"))


WINDOW_COUNTS = "window_start timestamp, window_end timestamp, carrier string, status string, events long"


def count_status_windows(carriers: DataFrame, window: str = "1 hour") -> Step:
    """A step over ``seen_events`` that counts events by window, carrier and status.

    A window closes when the newest arrival is ``DELAY`` past its end, so that no
    on-time event can reach it.  The batch that closes it stores its counts, once.
    """
    keys = ["window_start", "window_end", "carrier", "status"]

    def step(batch: Batch, changed: DataFrame) -> None:
        counted = (
            dedupe_events(batch, changed)
            .select("shipment_id", F.window("event_ts", window).alias("w"), clean_code("status").alias("status"))
            .join(carriers, "shipment_id", "left")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "carrier", "status", F.lit(1).cast("long").alias("events"))
        )
        end = F.col("window_end") + F.expr(f"INTERVAL {DELAY}")
        still_open = batch.previous("open_windows", WINDOW_COUNTS).where(~batch.passed_before(end))
        known = counted.unionByName(still_open).groupBy(*keys).agg(F.sum("events").alias("events"))
        windows = batch.write("open_windows", known)
        batch.write("closed_windows", windows.where(batch.passed(end)))

    return step


def status_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all windows closed so far."""
    return read_batches(spark, folder, "closed_windows", WINDOW_COUNTS).drop("batch")


SHIPMENT_STATES = "shipment_id string, status string, event_ts timestamp, first_delivered_ts timestamp, event_count long"


def shipment_changes(events: DataFrame) -> DataFrame:
    """The state of each shipment, kept by Spark for the whole stream: latest event, first delivery, distinct events.

    Each event is split in two: what it says, and a mark that it exists.  Copies
    of either are dropped, so counting the marks counts the events, and a
    shipment with very many events is counted in parts before they are added.
    """
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("event_ts", "timestamp"), ("status", "string"))]
    said = F.struct("event_id", "event_ts", clean_code("status").alias("status"), F.lit(0).alias("mark"))
    facts = events.select(
        "shipment_id", "received_ts", F.explode(F.array(said, F.struct("event_id", *nothing, F.lit(1).alias("mark")))).alias("fact")
    ).select("shipment_id", "received_ts", "fact.*")
    return facts.dropDuplicates(["shipment_id", "event_id", "event_ts", "status", "mark"]).groupBy("shipment_id").agg(
        F.max(F.when(F.col("mark") == 0, F.struct("event_ts", "event_id", "status"))).alias("latest"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col("event_ts"))).alias("first_delivered_ts"),
        F.sum("mark").alias("event_count"),
        F.max("received_ts").alias("received_ts"),
    )


def store_shipments(batch: Batch, changed: DataFrame) -> None:
    """Store the new state of the shipments that a batch changed, and of no others."""
    batch.write("states", changed.select("shipment_id", "latest.status", "latest.event_ts", "first_delivered_ts", "event_count"))


def shipment_states(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every shipment: latest status and time, first delivery and number of events."""
    states = read_batches(spark, folder, "states", SHIPMENT_STATES)
    columns = [c for c in states.columns if c != "batch"]
    return states.groupBy("shipment_id").agg(F.max_by(F.struct(*columns), "batch").alias("state")).select("state.*")


FILE_CHANGES = "shipment_id string, event_id string, file_ts timestamp, event_ts timestamp, status string"


def file_changes(events: DataFrame, file: str = "minute") -> DataFrame:
    """What each landed file says about each event; Spark keeps for the whole stream what was said, and drops repeats.

    Files are told apart by the ``file`` unit of their arrival.
    """
    came, status = F.date_trunc(file, "received_ts").alias("file_ts"), clean_code("status").alias("status")
    said = events.select("shipment_id", "event_id", came, "event_ts", status, "received_ts")
    return said.dropDuplicates(["shipment_id", "event_id", "file_ts", "event_ts", "status"])


@single_pass
def store_file_changes(batch: Batch, changed: DataFrame) -> None:
    """Store what a batch adds to the files of :func:`file_changes`."""
    batch.write("file_changes", changed.drop("received_ts"))


def states_after_files(spark: SparkSession, folder: str) -> DataFrame:
    """The state of each shipment after every file that has a row of it; later files change no row.

    An event is new in the first file of the first batch that brought it.
    """
    copies = Window.partitionBy("shipment_id", "event_id").orderBy("batch", "file_ts")
    said = read_batches(spark, folder, "file_changes", FILE_CHANGES).withColumn("is_new", F.row_number().over(copies) == 1)
    # moved before they are grouped, so that no task sorts its rows both by event and by file
    changes = said.repartition("shipment_id", "file_ts").groupBy("shipment_id", "file_ts").agg(
        F.max(F.struct("event_ts", "event_id", "status")).alias("latest"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col("event_ts"))).alias("delivered_ts"),
        F.count_if("is_new").alias("new_events"),
    )
    so_far = Window.partitionBy("shipment_id").orderBy("file_ts")  # one row per file
    latest = F.max("latest").over(so_far)
    return changes.select(
        "file_ts", "shipment_id", latest["status"].alias("status"), latest["event_ts"].alias("event_ts"),
        F.min("delivered_ts").over(so_far).alias("first_delivered_ts"), F.sum("new_events").over(so_far).alias("event_count"),
    )
