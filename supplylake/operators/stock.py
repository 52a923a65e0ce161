"""Stock against its movements: allocation to customer lines, reconciliation and turnover in money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, decimal_sql, parse_decimal, safe_ratio
from supplylake.functions.running import total_before
from supplylake.operators.silver import (
    CLEANSED_INVENTORY_SQL,
    CONFORMED_PRODUCTION_ORDERS_SQL,
    CONFORMED_SHIPMENTS_SQL,
    LATEST_INVENTORY_SQL,
)


def stock_allocation(stock: DataFrame, lines: DataFrame, shipments: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Serve each plant's open customer lines from its stock on ``snapshot_date``, in due order.

    ``stock`` has one clean row per date, plant and SKU.  Lines due after that
    day take what they still need, or all that earlier lines leave, so none
    gets units while an earlier one is short.  Units shipped by the end of
    the day no longer need stock.
    """
    cutoff = F.lit(dt.datetime.combine(snapshot_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc))
    shipped = (
        shipments.distinct()
        .where(F.col("line_id").isNotNull() & (F.col("ship_ts") < cutoff))
        .groupBy("line_id")
        .agg(F.sum("shipped_qty").alias("shipped"))
    )
    due = lines.distinct().where((F.col("ordered_qty") > 0) & (F.col("due_ts") >= cutoff))
    sent = F.greatest(F.lit(0), F.least(F.coalesce("shipped", F.lit(0)), F.col("ordered_qty")))
    open_lines = due.join(shipped, "line_id", "left").select(
        "line_id",
        clean_code("plant_id").alias("plant_id"),
        clean_code("sku").alias("sku"),
        "due_ts",
        F.to_date("due_ts").alias("due_day"),
        (F.col("ordered_qty") - sent).cast("bigint").alias("open_qty"),
    ).where("open_qty > 0")
    queued = total_before(open_lines, ["plant_id", "sku"], "due_day", ["due_ts", "line_id"], "open_qty")
    on_hand = stock.where(F.col("snapshot_date") == F.lit(snapshot_date)).select("plant_id", "sku", "on_hand_qty")
    left = F.coalesce("on_hand_qty", F.lit(0)) - F.col("before")
    allocated = F.greatest(F.lit(0), F.least("open_qty", left)).cast("bigint")
    return queued.join(on_hand, ["plant_id", "sku"], "left").select(
        "line_id", "plant_id", "sku", "due_ts", "open_qty",
        allocated.alias("allocated_qty"), (F.col("open_qty") - allocated).alias("short_qty"),
    )


def stock_reconciliation(
    stock: DataFrame, orders: DataFrame, receipts: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Each counted stock beside what the previous count and the movements since then lead to expect.

    All counts and movements are first summed per plant, SKU and day.  Running
    totals over these days then give the movements between two counts, so no
    count is joined with its movements.
    """
    keys = ("plant_id", "sku")
    code = [clean_code(key).alias(key) for key in keys]
    moved = [
        (orders.distinct(), F.to_date("end_ts"), "actual_qty", "produced"),
        (receipts.distinct(), F.col("receipt_date"), "received_qty", "received"),
        (shipments.distinct(), F.to_date("ship_ts"), "shipped_qty", "shipped"),
    ]
    days = stock.where(F.col("on_hand_qty").isNotNull()).select(*keys, F.col("snapshot_date").alias("day"), "on_hand_qty")
    for rows, day, quantity, name in moved:
        part = rows.select(*code, day.alias("day"), F.col(quantity).cast("bigint").alias(name))
        days = days.unionByName(part.where(F.col("day").isNotNull()), allowMissingColumns=True)
    names = [name for *_, name in moved]
    daily = days.groupBy(*keys, "day").agg(F.max("on_hand_qty").alias("on_hand_qty"), *[F.sum(n).alias(n) for n in names])

    by_day = Window.partitionBy(*keys).orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(
        *keys, "day", "on_hand_qty", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in names]
    ).where(F.col("on_hand_qty").isNotNull())
    since = totals.select(
        *keys,
        F.col("day").alias("snapshot_date"),
        F.lag("day").over(by_day).alias("previous_date"),
        "on_hand_qty",
        *[(F.col(n) - F.lag(n).over(by_day)).alias(n) for n in names],
        F.lag("on_hand_qty").over(by_day).cast("bigint").alias("previous_qty"),
    ).where(F.col("previous_date").isNotNull())
    expected = F.col("previous_qty") + F.col("produced") + F.col("received") - F.col("shipped")
    return since.select(
        *keys, "snapshot_date", "previous_date", "on_hand_qty", *names,
        expected.alias("expected_qty"), (F.col("on_hand_qty") - expected).alias("variance"),
    )


def inventory_value_turnover(stock: DataFrame, shipments: DataFrame, standard_costs: DataFrame) -> DataFrame:
    """Per plant and month with valued stock: value shipped over the mean daily stock value.

    ``stock`` has the newest copy of each snapshot.  Both sides leave out SKUs
    without a standard cost, so they cover the same goods.  Shipments are
    summed per plant, month and SKU before they meet the costs.
    """
    costs = (
        standard_costs.groupBy(clean_code("sku").alias("sku"))
        .agg(F.max(parse_decimal("standard_cost_usd")).alias("cost"))
        .where(F.col("cost").isNotNull())
    )
    counted = stock.select(
        clean_code("plant_id").alias("plant_id"), clean_code("sku").alias("sku"), "snapshot_date", "on_hand_qty"
    ).dropna(subset=["plant_id", "snapshot_date", "on_hand_qty"])
    daily = counted.join(costs, "sku").groupBy("plant_id", "snapshot_date").agg(
        F.sum(F.col("on_hand_qty") * F.col("cost")).alias("value")
    )
    held = daily.groupBy("plant_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.avg("value").alias("avg_stock_value")
    )
    sent = shipments.distinct().dropna(subset=["ship_ts", "shipped_qty"])
    sent = sent.groupBy("plant_id", F.trunc(F.to_date("ship_ts"), "month").alias("month"), "sku").agg(
        F.sum("shipped_qty").alias("units")
    )
    value = sent.join(costs, "sku").groupBy("plant_id", "month").agg(F.sum(F.col("units") * F.col("cost")).alias("value"))
    out = held.join(value, ["plant_id", "month"], "left")
    out = out.withColumn("shipped_value", F.coalesce("value", F.lit(0.0)))
    out = out.withColumn("turnover", safe_ratio(F.col("shipped_value"), F.col("avg_stock_value")))
    days = F.dayofmonth(F.last_day("month"))
    return out.select(
        "plant_id", "month", "shipped_value", "avg_stock_value", "turnover",
        safe_ratio(days, F.col("turnover")).alias("days_on_hand"),
    )


# Reference SQL (DuckDB, raw tables as views), at the jobs' dates: stock of
# 2025-03-17, shipments up to 2025-04-05.

_COUNTED_SQL = f"""
SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, plant_id, sku
        ORDER BY ingest_date DESC NULLS LAST, on_hand_qty DESC NULLS LAST, safety_stock_qty DESC NULLS LAST) AS place
    FROM ({CLEANSED_INVENTORY_SQL}) AS cleansed
    WHERE len(list_filter(reject_reasons, lambda reason: reason IS NOT NULL)) = 0
) AS ranked
WHERE place = 1
"""

STOCK_ALLOCATION_SQL = f"""
WITH shipped AS (
    SELECT line_id, sum(shipped_qty) AS shipped
    FROM (SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed) AS sent
    WHERE ship_ts < TIMESTAMP '2025-03-18 00:00:00' GROUP BY line_id
), open_lines AS (
    SELECT l.line_id, {clean_code_sql('l.plant_id')} AS plant_id, {clean_code_sql('l.sku')} AS sku,
           l.due_ts AT TIME ZONE 'UTC' AS due_ts,
           CAST(l.ordered_qty - greatest(0, least(coalesce(s.shipped, 0), l.ordered_qty)) AS BIGINT) AS open_qty
    FROM (SELECT DISTINCT * FROM demand_lines) AS l LEFT JOIN shipped AS s USING (line_id)
    WHERE l.ordered_qty > 0 AND l.due_ts >= TIMESTAMPTZ '2025-03-18 00:00:00+00'
), queued AS (
    SELECT o.*, coalesce(c.on_hand_qty, 0) - coalesce(sum(o.open_qty) OVER (
               PARTITION BY o.plant_id, o.sku ORDER BY o.due_ts, o.line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stock_left
    FROM open_lines AS o
    LEFT JOIN ({_COUNTED_SQL}) AS c
      ON c.plant_id = o.plant_id AND c.sku = o.sku AND c.snapshot_date = DATE '2025-03-17'
    WHERE o.open_qty > 0
)
SELECT line_id, plant_id, sku, due_ts, open_qty,
       CAST(greatest(0, least(open_qty, stock_left)) AS BIGINT) AS allocated_qty,
       CAST(open_qty - greatest(0, least(open_qty, stock_left)) AS BIGINT) AS short_qty
FROM queued
"""

STOCK_RECONCILIATION_SQL = f"""
WITH counts AS (
    SELECT plant_id, sku, snapshot_date, on_hand_qty,
           lag(snapshot_date) OVER w AS previous_date, lag(on_hand_qty) OVER w AS previous_qty
    FROM ({_COUNTED_SQL}) AS counted
    WHERE on_hand_qty IS NOT NULL
    WINDOW w AS (PARTITION BY plant_id, sku ORDER BY snapshot_date)
), moves AS (
    SELECT plant_id, sku, CAST(end_ts AS DATE) AS day, actual_qty AS produced, 0 AS received, 0 AS shipped
    FROM (SELECT DISTINCT * FROM ({CONFORMED_PRODUCTION_ORDERS_SQL}) AS conformed) AS orders
    UNION ALL
    SELECT {clean_code_sql('plant_id')}, {clean_code_sql('sku')}, receipt_date, 0, received_qty, 0
    FROM (SELECT DISTINCT * FROM goods_receipts) AS receipts
    UNION ALL
    SELECT plant_id, sku, CAST(ship_ts AS DATE), 0, 0, shipped_qty
    FROM (SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed) AS sent
), since AS (
    SELECT c.plant_id, c.sku, c.snapshot_date, c.previous_date, c.on_hand_qty, c.previous_qty,
           CAST(coalesce(sum(m.produced), 0) AS BIGINT) AS produced,
           CAST(coalesce(sum(m.received), 0) AS BIGINT) AS received,
           CAST(coalesce(sum(m.shipped), 0) AS BIGINT) AS shipped
    FROM counts AS c
    LEFT JOIN moves AS m
      ON m.plant_id = c.plant_id AND m.sku = c.sku AND m.day > c.previous_date AND m.day <= c.snapshot_date
    WHERE c.previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT plant_id, sku, snapshot_date, previous_date, on_hand_qty, produced, received, shipped,
       previous_qty + produced + received - shipped AS expected_qty,
       on_hand_qty - (previous_qty + produced + received - shipped) AS variance
FROM since
"""

INVENTORY_VALUE_TURNOVER_SQL = f"""
WITH costs AS (
    SELECT {clean_code_sql('sku')} AS sku, max({decimal_sql('standard_cost_usd')}) AS cost
    FROM standard_costs GROUP BY 1 HAVING cost IS NOT NULL
), daily AS (
    SELECT {clean_code_sql('plant_id')} AS plant_id, snapshot_date, sum(on_hand_qty * cost) AS value
    FROM ({LATEST_INVENTORY_SQL}) AS latest JOIN costs ON costs.sku = {clean_code_sql('latest.sku')}
    WHERE snapshot_date IS NOT NULL AND on_hand_qty IS NOT NULL AND {clean_code_sql('plant_id')} IS NOT NULL
    GROUP BY 1, 2
), held AS (
    SELECT plant_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, avg(value) AS avg_stock_value
    FROM daily GROUP BY 1, 2
), sent AS (
    SELECT plant_id, CAST(date_trunc('month', ship_ts) AS DATE) AS month, sum(shipped_qty * cost) AS value
    FROM (SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed) AS shipments JOIN costs USING (sku)
    WHERE ship_ts <= TIMESTAMP '2025-04-05 00:00:00'
    GROUP BY 1, 2
)
SELECT plant_id, month, coalesce(value, 0) AS shipped_value, avg_stock_value,
       coalesce(value, 0) / NULLIF(avg_stock_value, 0) AS turnover,
       dayofmonth(last_day(month)) / NULLIF(coalesce(value, 0) / NULLIF(avg_stock_value, 0), 0) AS days_on_hand
FROM held LEFT JOIN sent USING (plant_id, month)
"""
