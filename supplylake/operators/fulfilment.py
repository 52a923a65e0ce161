"""Customer fulfilment: shipment delivery outcomes, OTIF, fill rate and backorders.

Shipments are reduced to one row per demand line before they meet the lines,
so each KPI joins two relations keyed by ``line_id`` and never sums a line's
ordered quantity more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, safe_ratio, utc_sql
from supplylake.operators.silver import CONFORMED_SHIPMENTS_SQL


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros.isNotNull(), (micros - micros % 1000000) / 1000000).cast("bigint")


def shipment_delivery(shipments: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per shipment sent by ``as_of``: first delivery, signed delay and outcome.

    ``shipments`` are conformed shipment rows; each distinct row is one
    shipment.  The first DELIVERED event up to ``as_of`` is found by an
    aggregation on the events, which is then joined to the shipments on the
    same key, so the events are shuffled once, already reduced.
    """
    cutoff = _ts(as_of)
    delivered = (
        events.where((clean_code("status") == "DELIVERED") & (F.col("event_ts") <= cutoff))
        .groupBy(clean_code("shipment_id").alias("shipment_id"))
        .agg(F.min("event_ts").alias("delivered_ts"))
    )
    sent = shipments.distinct().where(F.col("ship_ts") <= cutoff)
    out = sent.join(delivered, "shipment_id", "left")
    delay = seconds_between(F.col("delivered_ts"), F.col("eta_ts"))
    outcome = (
        F.when(F.col("delivered_ts").isNotNull() & F.col("eta_ts").isNull(), F.lit(None).cast("string"))
        .when(F.col("delivered_ts") <= F.col("eta_ts"), "ON_TIME")
        .when(F.col("delivered_ts") > F.col("eta_ts"), "LATE")
        .when(F.col("eta_ts") < cutoff, "OVERDUE")
        .otherwise("OPEN")
    )
    return out.select(
        "shipment_id",
        "plant_id",
        "carrier",
        "sku",
        "shipped_qty",
        "line_id",
        "ship_ts",
        "eta_ts",
        "delivered_ts",
        delay.cast("bigint").alias("delay_seconds"),
        outcome.alias("outcome"),
        "destination_dc",
    )


def due_lines(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct demand lines with a positive quantity due by ``as_of``."""
    return lines.distinct().where(
        F.col("due_ts").isNotNull() & (F.col("ordered_qty") > 0) & (F.col("due_ts") <= _ts(as_of))
    )


def kpi_otif(lines: DataFrame, deliveries: DataFrame, as_of: dt.datetime, grace_seconds: int = 0) -> DataFrame:
    """On-time, in-full and OTIF counts and rates of due demand lines per plant.

    On time: the line's last delivery is no later than due time plus grace.
    In full: delivered quantity covers the order.  No delivery fails both.
    """
    per_line = (
        deliveries.where(F.col("delivered_ts").isNotNull() & F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(F.max("delivered_ts").alias("last_delivered"), F.sum("shipped_qty").alias("delivered_qty"))
    )
    due = due_lines(lines, as_of)
    joined = due.join(per_line, "line_id", "left")
    deadline = F.col("due_ts") + F.make_dt_interval(secs=F.lit(grace_seconds))
    on_time = F.coalesce(F.col("last_delivered") <= deadline, F.lit(False))
    in_full = F.coalesce(F.col("delivered_qty") >= F.col("ordered_qty"), F.lit(False))
    counted = joined.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(on_time).alias("on_time_lines"),
        F.count_if(in_full).alias("in_full_lines"),
        F.count_if(on_time & in_full).alias("otif_lines"),
    )
    return counted.select(
        "plant_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "on_time_lines", "in_full_lines", "otif_lines")],
        safe_ratio(F.col("on_time_lines"), F.col("lines")).alias("on_time_rate"),
        safe_ratio(F.col("in_full_lines"), F.col("lines")).alias("in_full_rate"),
        safe_ratio(F.col("otif_lines"), F.col("lines")).alias("otif_rate"),
    )


def kpi_fill_rate(lines: DataFrame, shipments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unit and line fill rates of due lines per plant, counting units shipped by the due time.

    A line's filled units are its shipments' units sent by its due time,
    capped at the order.  Lines and shipments meet in one left join on
    ``line_id``; the per-line sum then needs no further shuffle.
    """
    due = due_lines(lines, as_of)
    sent = shipments.distinct().where(F.col("line_id").isNotNull()).select("line_id", "shipped_qty", "ship_ts")
    joined = due.join(sent, "line_id", "left")
    in_time = F.when(F.col("ship_ts") <= F.col("due_ts"), F.col("shipped_qty"))
    per_line = joined.groupBy("line_id", "plant_id", "ordered_qty").agg(F.sum(in_time).alias("shipped"))
    filled = F.least(F.coalesce(F.col("shipped"), F.lit(0)), F.col("ordered_qty"))
    per_line = per_line.withColumn("filled", filled)
    counted = per_line.groupBy("plant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("ordered_qty").cast("bigint").alias("ordered_units"),
        F.sum("filled").cast("bigint").alias("filled_units"),
        F.count_if(F.col("filled") == F.col("ordered_qty")).cast("bigint").alias("full_lines"),
    )
    return counted.select(
        "plant_id",
        "lines",
        "ordered_units",
        "filled_units",
        safe_ratio(F.col("filled_units"), F.col("ordered_units")).alias("unit_fill_rate"),
        "full_lines",
        safe_ratio(F.col("full_lines"), F.col("lines")).alias("line_fill_rate"),
    )


AGE_BUCKETS = ("0-7", "8-14", "15-30", "31+")


def kpi_backorder_aging(lines: DataFrame, shipments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Backordered due lines and open units per plant and bucket of days past due."""
    due = due_lines(lines, as_of)
    shipped = (
        shipments.distinct()
        .where(F.col("line_id").isNotNull() & (F.col("ship_ts") <= _ts(as_of)))
        .groupBy("line_id")
        .agg(F.sum("shipped_qty").alias("shipped"))
    )
    joined = due.join(shipped, "line_id", "left")
    open_qty = F.col("ordered_qty") - F.least(F.coalesce(F.col("shipped"), F.lit(0)), F.col("ordered_qty"))
    age = F.datediff(F.lit(as_of.date()), F.to_date("due_ts"))
    bucket = (
        F.when(F.col("age_days") <= 7, "0-7")
        .when(F.col("age_days") <= 14, "8-14")
        .when(F.col("age_days") <= 30, "15-30")
        .otherwise("31+")
    )
    backorders = joined.select("plant_id", open_qty.alias("open_qty"), age.alias("age_days")).where(
        F.col("open_qty") > 0
    )
    return (
        backorders.withColumn("bucket", bucket)
        .groupBy("plant_id", "bucket")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("backorder_lines"),
            F.sum("open_qty").cast("bigint").alias("open_units"),
            F.max("age_days").cast("int").alias("oldest_age_days"),
        )
    )


# Reference SQL (DuckDB, raw tables as views) for the fulfilment marts, at the
# default reporting time of the jobs, 2025-04-05 00:00 UTC.

DELIVERIES_SQL = f"""
WITH sent AS (
    SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed
), delivered AS (
    SELECT {clean_code_sql('shipment_id')} AS shipment_id, min({utc_sql('event_ts')}) AS delivered_ts
    FROM shipment_events
    WHERE {clean_code_sql('status')} = 'DELIVERED' AND event_ts <= TIMESTAMPTZ '2025-04-05 00:00:00+00'
    GROUP BY 1
)
SELECT s.shipment_id, s.plant_id, s.carrier, s.sku, s.shipped_qty, s.line_id, s.ship_ts, s.eta_ts,
       d.delivered_ts,
       CAST(trunc(epoch(d.delivered_ts) - epoch(s.eta_ts)) AS BIGINT) AS delay_seconds,
       CASE WHEN d.delivered_ts IS NOT NULL AND s.eta_ts IS NULL THEN NULL
            WHEN d.delivered_ts <= s.eta_ts THEN 'ON_TIME'
            WHEN d.delivered_ts > s.eta_ts THEN 'LATE'
            WHEN s.eta_ts < TIMESTAMP '2025-04-05 00:00:00' THEN 'OVERDUE'
            ELSE 'OPEN' END AS outcome,
       s.destination_dc
FROM sent AS s LEFT JOIN delivered AS d ON d.shipment_id = s.shipment_id
WHERE s.ship_ts <= TIMESTAMP '2025-04-05 00:00:00'
"""

SHIPMENT_DELIVERY_SQL = f"SELECT * EXCLUDE (destination_dc) FROM ({DELIVERIES_SQL}) AS deliveries"

_DUE_LINES_SQL = """
SELECT DISTINCT line_id, plant_id, sku, ordered_qty, due_ts AT TIME ZONE 'UTC' AS due_ts
FROM demand_lines
WHERE due_ts IS NOT NULL AND ordered_qty > 0 AND due_ts <= TIMESTAMPTZ '2025-04-05 00:00:00+00'
"""

OTIF_SQL = f"""
WITH per_line AS (
    SELECT line_id, max(delivered_ts) AS last_delivered, sum(shipped_qty) AS delivered_qty
    FROM ({SHIPMENT_DELIVERY_SQL}) AS deliveries
    WHERE delivered_ts IS NOT NULL AND line_id IS NOT NULL
    GROUP BY line_id
), rated AS (
    SELECT l.plant_id,
           coalesce(p.last_delivered <= l.due_ts, FALSE) AS on_time,
           coalesce(p.delivered_qty >= l.ordered_qty, FALSE) AS in_full
    FROM ({_DUE_LINES_SQL}) AS l LEFT JOIN per_line AS p ON p.line_id = l.line_id
)
SELECT plant_id, count(*) AS lines,
       count(*) FILTER (WHERE on_time) AS on_time_lines,
       count(*) FILTER (WHERE in_full) AS in_full_lines,
       count(*) FILTER (WHERE on_time AND in_full) AS otif_lines,
       count(*) FILTER (WHERE on_time) / count(*) AS on_time_rate,
       count(*) FILTER (WHERE in_full) / count(*) AS in_full_rate,
       count(*) FILTER (WHERE on_time AND in_full) / count(*) AS otif_rate
FROM rated
GROUP BY plant_id
"""

FILL_RATE_SQL = f"""
WITH sent AS (
    SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed
), per_line AS (
    SELECT l.plant_id, l.ordered_qty,
           least(coalesce(sum(s.shipped_qty) FILTER (WHERE s.ship_ts <= l.due_ts), 0), l.ordered_qty) AS filled
    FROM ({_DUE_LINES_SQL}) AS l LEFT JOIN sent AS s ON s.line_id = l.line_id
    GROUP BY l.line_id, l.plant_id, l.ordered_qty
)
SELECT plant_id, count(*) AS lines, CAST(sum(ordered_qty) AS BIGINT) AS ordered_units,
       CAST(sum(filled) AS BIGINT) AS filled_units, sum(filled) / sum(ordered_qty) AS unit_fill_rate,
       count(*) FILTER (WHERE filled = ordered_qty) AS full_lines,
       count(*) FILTER (WHERE filled = ordered_qty) / count(*) AS line_fill_rate
FROM per_line
GROUP BY plant_id
"""

BACKORDER_AGING_SQL = f"""
WITH shipped AS (
    SELECT line_id, sum(shipped_qty) AS shipped
    FROM (SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed) AS sent
    WHERE line_id IS NOT NULL AND ship_ts <= TIMESTAMP '2025-04-05 00:00:00'
    GROUP BY line_id
), backorders AS (
    SELECT l.plant_id, l.ordered_qty - least(coalesce(s.shipped, 0), l.ordered_qty) AS open_qty,
           date_diff('day', CAST(l.due_ts AS DATE), DATE '2025-04-05') AS age_days
    FROM ({_DUE_LINES_SQL}) AS l LEFT JOIN shipped AS s ON s.line_id = l.line_id
)
SELECT plant_id,
       CASE WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 14 THEN '8-14'
            WHEN age_days <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       count(*) AS backorder_lines, CAST(sum(open_qty) AS BIGINT) AS open_units,
       CAST(max(age_days) AS INTEGER) AS oldest_age_days
FROM backorders
WHERE open_qty > 0
GROUP BY 1, 2
"""
