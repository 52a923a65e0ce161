"""Logistics marts: shipment status, status dwell times and delivery performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, safe_ratio, utc_sql
from supplylake.operators.fulfilment import DELIVERIES_SQL

PROMISE_HOURS = 6  # promised transit times within so many hours count as alike
LONGEST_PROMISE = 240  # hours; longer promises count as one
LATENESS_KEYS = ("promise", "carrier", "plant_id", "destination_dc")
PRIOR = 20.0  # shipments' worth of trust in the wider group, which steadies rare ones


def shipment_latest_status(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest status, time and position per shipment, with its distinct event count.

    Events are ordered by ``event_ts`` then ``event_id``.  Copies of an event
    are first reduced per (shipment, event) and then per shipment, two
    aggregations that combine map-side instead of sorting all events.
    """
    if as_of is not None:
        events = events.where(F.col("event_ts") <= F.lit(as_of).cast("timestamp"))
    latest = F.struct("event_ts", "event_id", clean_code("status").alias("status"), "lat", "lon")
    per_event = events.groupBy("shipment_id", "event_id").agg(F.max(latest).alias("latest"))
    return per_event.groupBy("shipment_id").agg(
        F.max("latest").alias("latest"), F.count(F.lit(1)).cast("bigint").alias("event_count")
    ).select(
        "shipment_id",
        F.col("latest.status").alias("status"),
        F.col("latest.event_ts").alias("event_ts"),
        F.col("latest.lat").alias("lat"),
        F.col("latest.lon").alias("lon"),
        "event_count",
    )


def status_transitions(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each event of a shipment beside its successor (by ``event_ts``, then ``event_id``).

    Events are made unique and their status cleansed.  A shipment with very
    many events must not land in one task, so successors are found within
    (shipment, ``bucket`` of event time) groups.  The last event of a group is
    followed by the first one of the shipment's next group, so a second window
    holds only such edge events of a shipment together.
    Returns from_status, to_status, event_ts and next_ts, one row per event
    that has a successor.
    """
    unique = events.select(
        "event_id", "shipment_id", "event_ts", clean_code("status").alias("status")
    ).distinct().withColumn("bucket", F.date_trunc(bucket, "event_ts"))
    order = ("event_ts", "event_id")
    within = Window.partitionBy("shipment_id", "bucket").orderBy(*order)
    follower = F.struct("status", "event_ts")
    linked = unique.withColumns(
        {"next": F.lead(follower).over(within), "is_first": F.row_number().over(within) == 1}
    )
    at_edge = F.col("is_first") | F.col("next").isNull()
    edges = Window.partitionBy("shipment_id", "inner").orderBy(*order)
    linked = linked.withColumn("inner", F.when(~at_edge, F.col("bucket")))
    linked = linked.withColumn("next", F.coalesce("next", F.lead(follower).over(edges)))
    return linked.where(F.col("next").isNotNull()).select(
        F.col("status").alias("from_status"),
        F.col("next.status").alias("to_status"),
        "event_ts",
        F.col("next.event_ts").alias("next_ts"),
    )


def shipment_status_dwell(events: DataFrame) -> DataFrame:
    """Per pair of consecutive statuses within a shipment: transitions and seconds between."""
    pairs = status_transitions(events)
    micros = F.unix_micros("next_ts") - F.unix_micros("event_ts")
    seconds = ((micros - micros % 1000000) / 1000000).cast("bigint")
    return (
        pairs.groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"), F.sum(seconds).cast("bigint").alias("total_seconds"))
        .withColumn("mean_seconds", safe_ratio(F.col("total_seconds"), F.col("transitions")))
    )


def _delivery_measures() -> list[Column]:
    outcome = F.col("outcome")
    transit = F.when(
        F.col("delivered_ts").isNotNull(), F.unix_micros("delivered_ts") - F.unix_micros("ship_ts")
    )
    late_delay = F.when(outcome == "LATE", F.col("delay_seconds"))
    return [
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.count_if(outcome == "ON_TIME").cast("bigint").alias("on_time"),
        F.count_if(outcome == "LATE").cast("bigint").alias("late"),
        F.count_if(outcome == "OVERDUE").cast("bigint").alias("overdue"),
        F.count_if(outcome == "OPEN").cast("bigint").alias("open"),
        (F.sum(transit) / F.count(transit) / 3.6e9).alias("mean_transit_hours"),
        (F.sum(late_delay) / F.count(late_delay) / 3600.0).alias("mean_late_delay_hours"),
    ]


_MEASURE_ORDER = (
    "shipments",
    "on_time",
    "late",
    "overdue",
    "open",
    "on_time_share",
    "mean_transit_hours",
    "mean_late_delay_hours",
)


def _performance(deliveries: DataFrame, keys: list[Column]) -> DataFrame:
    grouped = deliveries.groupBy(*keys).agg(*_delivery_measures())
    return grouped.withColumn(
        "on_time_share", safe_ratio(F.col("on_time"), F.col("on_time") + F.col("late"))
    )


def carrier_performance(deliveries: DataFrame) -> DataFrame:
    """Per carrier (trimmed, case-insensitive, shown upper-cased): delivery outcomes and times."""
    out = _performance(deliveries, [clean_code("carrier").alias("carrier")])
    return out.select("carrier", *_MEASURE_ORDER)


def lane_performance(deliveries: DataFrame) -> DataFrame:
    """The delivery measures per lane, from plant to destination distribution centre."""
    out = _performance(deliveries, [F.col("plant_id"), F.col("destination_dc")])
    return out.select("plant_id", "destination_dc", *_MEASURE_ORDER)


def late_shipment_forecast(deliveries: DataFrame, start: dt.datetime) -> DataFrame:
    """For each shipment sent from ``start`` on that met or missed its ETA: how likely it was to miss it.

    Mostly it is the promised transit time that decides.  The forecast is the
    share of late ones among past shipments with a like promise, of the same
    carrier, on the same lane.  Each of these steps leans on the one before it
    with the trust of ``PRIOR`` shipments, so a lane with little history gets
    its carrier's share.  Past are shipments whose ETA lay before ``start``:
    whether they met it was known by then.
    """
    hours = F.floor((F.unix_micros("eta_ts") - F.unix_micros("ship_ts")) / (PROMISE_HOURS * 3600 * 1000000))
    text = lambda c: F.coalesce(c, F.lit(""))
    sent = deliveries.select(
        "shipment_id", "ship_ts", "eta_ts", "delivered_ts", "outcome",
        F.greatest(F.lit(-1), F.least(F.lit(LONGEST_PROMISE // PROMISE_HOURS), hours)).alias("promise"),
        text(clean_code("carrier")).alias("carrier"), text(F.col("plant_id")).alias("plant_id"),
        text(clean_code("destination_dc")).alias("destination_dc"),
    )
    late = F.coalesce(F.col("delivered_ts") > F.col("eta_ts"), F.lit(True))
    counts = [F.sum("late").alias("late"), F.sum("seen").alias("seen")]
    past = sent.where((F.col("ship_ts") < F.lit(start)) & (F.col("eta_ts") < F.lit(start)))
    known = past.select(*LATENESS_KEYS, late.cast("int").alias("late"), F.lit(1).alias("seen")).groupBy(*LATENESS_KEYS).agg(*counts)

    overall = known.agg(((F.coalesce(F.sum("late"), F.lit(0)) + 1) / (F.coalesce(F.sum("seen"), F.lit(0)) + 2)).alias("probability"))
    rows = sent.where((F.col("ship_ts") >= F.lit(start)) & F.col("outcome").isin("ON_TIME", "LATE", "OVERDUE"))
    rows = rows.join(overall, F.lit(True))  # one row
    for keys in (LATENESS_KEYS[:1], LATENESS_KEYS[:2], LATENESS_KEYS):
        share = (F.coalesce("late", F.lit(0)) + PRIOR * F.col("probability")) / (F.coalesce("seen", F.lit(0)) + PRIOR)
        rows = rows.join(known.groupBy(*keys).agg(*counts), list(keys), "left")
        rows = rows.withColumn("probability", share).drop("late", "seen")
    return rows.select("shipment_id", "ship_ts", (F.col("outcome") != "ON_TIME").alias("was_late"), "probability")


# Reference SQL (DuckDB, raw tables as views) for the shipment-status marts;
# the as-of time of the status SQL is the default reporting time of the jobs.

LATEST_SHIPMENT_STATUS_SQL = f"""
SELECT shipment_id, status, event_ts, lat, lon, event_count
FROM (
    SELECT shipment_id, status, event_ts, lat, lon,
           count(DISTINCT event_id) OVER (PARTITION BY shipment_id) AS event_count,
           row_number() OVER (
               PARTITION BY shipment_id
               ORDER BY event_ts DESC, event_id DESC, status DESC NULLS LAST,
                        lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM (
        SELECT shipment_id, event_id, {utc_sql('event_ts')} AS event_ts, {clean_code_sql('status')} AS status, lat, lon
        FROM shipment_events
        WHERE event_ts <= TIMESTAMPTZ '2025-04-05 00:00:00+00'
    ) AS events
) AS ranked
WHERE rn = 1
"""

STATUS_DWELL_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, CAST(sum(seconds) AS BIGINT) AS total_seconds,
       sum(seconds) / count(*) AS mean_seconds
FROM (
    SELECT status AS from_status,
           lead(status) OVER w AS to_status,
           CAST(trunc(epoch(lead(event_ts) OVER w) - epoch(event_ts)) AS BIGINT) AS seconds
    FROM (
        SELECT DISTINCT event_id, shipment_id, {utc_sql('event_ts')} AS event_ts, {clean_code_sql('status')} AS status
        FROM shipment_events
    ) AS unique_events
    WINDOW w AS (PARTITION BY shipment_id ORDER BY event_ts, event_id)
) AS pairs
WHERE seconds IS NOT NULL
GROUP BY from_status, to_status
"""

_DELIVERY_MEASURES_SQL = """
count(*) AS shipments,
count(*) FILTER (WHERE outcome = 'ON_TIME') AS on_time,
count(*) FILTER (WHERE outcome = 'LATE') AS late,
count(*) FILTER (WHERE outcome = 'OVERDUE') AS overdue,
count(*) FILTER (WHERE outcome = 'OPEN') AS open,
count(*) FILTER (WHERE outcome = 'ON_TIME')
    / NULLIF(count(*) FILTER (WHERE outcome IN ('ON_TIME', 'LATE')), 0) AS on_time_share,
avg(epoch(delivered_ts) - epoch(ship_ts)) / 3600.0 AS mean_transit_hours,
avg(delay_seconds) FILTER (WHERE outcome = 'LATE') / 3600.0 AS mean_late_delay_hours
"""

CARRIER_PERFORMANCE_SQL = f"""
SELECT {clean_code_sql('carrier')} AS carrier, {_DELIVERY_MEASURES_SQL}
FROM ({DELIVERIES_SQL}) AS deliveries
GROUP BY 1
"""

LANE_PERFORMANCE_SQL = f"""
SELECT plant_id, destination_dc, {_DELIVERY_MEASURES_SQL}
FROM ({DELIVERIES_SQL}) AS deliveries
GROUP BY 1, 2
"""
