"""Delivery of alerts to a receiver outside the lake, while the streams run.

An alert goes out with the batch that brings the row which raises it.  The
alerts of a batch are stored before they are sent, and a delivery that fails is
repeated until it succeeds.  A batch that runs again after a crash sends the same
alerts under the same delivery name, by which the receiver can tell that it
has them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code
from supplylake.operators.production import anomaly_label
from supplylake.sources.lake import JSON_TIMESTAMP_FORMAT
from supplylake.streaming.batches import Batch, Step
from supplylake.streaming.events import on_time
from supplylake.streaming.telemetry import DELAY

ALERT_COLUMNS = ["alert", "subject_id", "window_start", "raised_ts"]
FIRST_ANOMALIES = "press_id string, ts timestamp, received_ts timestamp"
LONGEST_WAIT = 60.0

Receiver = Callable[[DataFrame, str], None]


def folder_receiver(path: str) -> Receiver:
    """A receiver that takes each delivery as a folder of JSON lines under ``path``; a repeated one replaces itself."""

    def receive(alerts: DataFrame, delivery: str) -> None:
        alerts.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{path}/{delivery}")

    return receive


def deliver(receiver: Receiver, alerts: DataFrame, delivery: str, wait_seconds: float = 1.0) -> None:
    """Hand ``alerts`` over under the name ``delivery``, again after each failure, waiting longer each time."""
    while True:
        try:
            return receiver(alerts, delivery)
        except Exception as error:  # whatever the receiver's client raises
            print(f"delivery {delivery} failed and will be repeated: {error}")
            time.sleep(wait_seconds)
            wait_seconds = min(2 * wait_seconds, LONGEST_WAIT)


def _send(batch: Batch, alerts: DataFrame, kind: str, receiver: Receiver, wait_seconds: float) -> None:
    stored = batch.write("alerts", alerts.withColumn("alert", F.lit(kind)).select(*ALERT_COLUMNS))
    if not stored.isEmpty():
        deliver(receiver, stored, f"{kind}-{batch.number}", wait_seconds)


def press_alerts(receiver: Receiver, size_hours: int = 3, min_anomalies: int = 3, wait_seconds: float = 1.0) -> Step:
    """A step over readings that reports a press once enough readings of a window are anomalous.

    Windows start on whole hours.  A reading (press, time) counts from its first
    on-time copy above a limit.  Of earlier batches only the anomalies are
    kept that share a window with readings which can still come on time.
    """
    reach = F.expr(f"INTERVAL {DELAY}") + F.expr(f"INTERVAL {size_hours} hours")

    def step(batch: Batch, rows: DataFrame) -> None:
        fresh = on_time(rows, "ts", DELAY).where(anomaly_label().isNotNull()).select("press_id", "ts", "received_ts", F.lit(False).alias("old"))
        known = batch.previous("anomalies", FIRST_ANOMALIES).withColumn("old", F.lit(True))
        first = fresh.unionByName(known).groupBy("press_id", "ts").agg(F.min("received_ts").alias("received_ts"), F.max("old").alias("old"))
        starts = F.explode(F.array(*[F.date_trunc("hour", "ts") - F.expr(f"INTERVAL {back} hours") for back in range(size_hours)]))
        windows = first.withColumn("window_start", starts).groupBy("press_id", "window_start").agg(
            F.sort_array(F.collect_list("received_ts")).alias("arrivals"), F.count_if("old").alias("before")
        )
        raised = windows.where((F.col("before") < min_anomalies) & (F.size("arrivals") >= min_anomalies))
        alerts = raised.select(F.col("press_id").alias("subject_id"), "window_start", F.get("arrivals", F.lit(min_anomalies - 1)).alias("raised_ts"))
        _send(batch, alerts, "PRESS_ANOMALY", receiver, wait_seconds)
        batch.write("anomalies", first.where(~batch.passed(F.col("ts") + reach)).drop("old"))

    return step


def delayed_shipments(events: DataFrame) -> DataFrame:
    """Shipments with an event of status DELAYED, late ones included, as state that Spark keeps for the whole stream."""
    delayed = events.where(clean_code("status") == "DELAYED").withColumn("batch_ts", F.current_timestamp())
    return delayed.groupBy("shipment_id").agg(
        F.min("received_ts").alias("received_ts"), (F.min("batch_ts") == F.max("batch_ts")).alias("is_new")
    )


def shipment_alerts(receiver: Receiver, wait_seconds: float = 1.0) -> Step:
    """A step over ``delayed_shipments`` that reports each shipment with its first delay."""

    def step(batch: Batch, changed: DataFrame) -> None:
        alerts = changed.where("is_new").select(F.col("shipment_id").alias("subject_id"), F.lit(None).cast("timestamp").alias("window_start"), F.col("received_ts").alias("raised_ts"))
        _send(batch, alerts, "SHIPMENT_DELAYED", receiver, wait_seconds)

    return step
