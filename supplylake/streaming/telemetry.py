"""Streaming alerts over landed press-sensor files.

Readings land as Parquet files in arrival order.  A press raises an alert
when it has enough anomalous readings inside a sliding event-time window, as
soon as no on-time reading can reach the window any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.operators.production import anomaly_label
from supplylake.sources.feeds import PRESS_TELEMETRY_SCHEMA
from supplylake.streaming.batches import Batch, Step, read_batches
from supplylake.streaming.events import on_time

DELAY = "2 hours"
READINGS = "press_id string, ts timestamp, plant_id string, temperature_c double, vibration_mm_s double"
READING_COLUMNS = [column.split()[0] for column in READINGS.split(", ")]
HOURS = "press_id string, hour_ts timestamp, plant_id string, anomalies long"
ALERTS = "press_id string, plant_id string, window_start timestamp, window_end timestamp, anomalies long"


def read_telemetry_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet telemetry files under ``landing_path`` as a stream."""
    reader = spark.readStream.schema(PRESS_TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def count_alerts(size_hours: int = 3, min_anomalies: int = 3) -> Step:
    """A step over readings that raises an alert for each press and window with enough anomalous ones.

    Windows start on whole hours.  Copies of a reading (press, time) are merged
    as long as on-time ones can come.  Then each hour is counted once, and a
    window adds up its hours.  The batch that closes a window stores its alert.
    """
    late = F.expr(f"INTERVAL {DELAY}")
    hour, size = F.expr("INTERVAL 1 hour"), F.expr(f"INTERVAL {size_hours} hours")

    def step(batch: Batch, rows: DataFrame) -> None:
        known = on_time(rows, "ts", DELAY).select(*READING_COLUMNS).unionByName(batch.previous("open_readings", READINGS))
        readings = known.groupBy("press_id", "ts").agg(*[F.max(c).alias(c) for c in READING_COLUMNS[2:]])
        counted = batch.passed(F.date_trunc("hour", "ts") + hour + late)
        batch.write("open_readings", readings.where(~counted).select(*READING_COLUMNS))

        hours = readings.where(counted & anomaly_label().isNotNull()).groupBy("press_id", F.date_trunc("hour", "ts").alias("hour_ts")).agg(
            F.max("plant_id").alias("plant_id"), F.count("*").alias("anomalies")
        )
        hours = batch.write("open_hours", hours.unionByName(batch.previous("open_hours", HOURS).where(~batch.passed_before(F.col("hour_ts") + size + late))))
        starts = F.explode(F.array(*[F.col("hour_ts") - F.expr(f"INTERVAL {back} hours") for back in range(size_hours)]))
        windows = hours.withColumn("window_start", starts).groupBy("press_id", "window_start").agg(
            F.max("plant_id").alias("plant_id"), F.sum("anomalies").alias("anomalies")
        )
        end = F.col("window_start") + size
        closed = batch.passed(end + late) & ~batch.passed_before(end + late)
        alerts = windows.where(closed & (F.col("anomalies") >= min_anomalies))
        batch.write("alerts", alerts.select("press_id", "plant_id", "window_start", end.alias("window_end"), "anomalies"))

    return step


def telemetry_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts of windows closed so far."""
    return read_batches(spark, folder, "alerts", ALERTS).drop("batch")
