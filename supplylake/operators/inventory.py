"""Inventory marts: health per plant and day, trend, turnover and projection."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.operators.fulfilment import DELIVERIES_SQL
from supplylake.operators.silver import (
    CONFORMED_SHIPMENTS_SQL,
    INVENTORY_KEY,
    LATEST_INVENTORY_SQL,
    LATEST_PURCHASE_ORDERS_SQL,
    SILVER_INVENTORY_SQL,
    dedupe_latest,
)
from supplylake.functions.parse import clean_code, safe_ratio

HEALTH_COLUMNS = (
    "snapshot_date",
    "plant_id",
    "total_on_hand_qty",
    "skus_below_safety",
    "sku_count",
    "pct_skus_below_safety",
)


def kpi_inventory_health(inventory: DataFrame) -> DataFrame:
    """Per snapshot date and plant: stock, SKUs below safety, distinct SKUs and their ratio.

    Sums run over every input row, so duplicated copies are summed, while
    SKUs are counted once; the ratio can then exceed 1.  The distinct count
    is planned as two aggregations: first per (date, plant, sku), which
    spreads a large plant over many tasks and combines map-side, then per
    (date, plant) over the much smaller per-SKU rows.
    """
    per_sku = inventory.groupBy("snapshot_date", "plant_id", "sku").agg(
        F.sum("on_hand_qty").alias("on_hand"),
        F.sum("is_below_safety").alias("below"),
    )
    return (
        per_sku.groupBy("snapshot_date", "plant_id")
        .agg(
            F.sum("on_hand").cast("bigint").alias("total_on_hand_qty"),
            F.sum("below").cast("bigint").alias("skus_below_safety"),
            F.count("sku").cast("bigint").alias("sku_count"),
        )
        .withColumn("pct_skus_below_safety", safe_ratio(F.col("skus_below_safety"), F.col("sku_count")))
        .select(*HEALTH_COLUMNS)
    )


def approx_inventory_health(inventory: DataFrame, lg_k: int = 14) -> DataFrame:
    """The health mart in one aggregation, with a HyperLogLog sketch SKU count.

    Sums stay exact.  The sketch (2^lg_k buckets, about 0.8% relative error
    at 14) keeps exact hashes while small, so small counts are exact, and
    one aggregation replaces the two that an exact distinct count needs.
    The ratio uses the returned count.
    """
    return (
        inventory.groupBy("snapshot_date", "plant_id")
        .agg(
            F.sum("on_hand_qty").cast("bigint").alias("total_on_hand_qty"),
            F.sum("is_below_safety").cast("bigint").alias("skus_below_safety"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "sku"), lg_k)).cast("bigint").alias("sku_count"),
        )
        .withColumn("pct_skus_below_safety", safe_ratio(F.col("skus_below_safety"), F.col("sku_count")))
        .select(*HEALTH_COLUMNS)
    )


def health_restatements(inventory: DataFrame) -> DataFrame:
    """Every version of the health mart's figures, with the ingest days on which it was known.

    ``inventory`` has all bronze copies.  A copy replaces the one that was the
    newest of its snapshot before, so it changes its date and plant only by the
    difference of the two.  These differences are summed per ingest day and then
    run up, so no day's mart is computed again.  Copies that change no figure
    open no version.  A row with a NULL key part replaces nothing and counts
    beside all others, as in the mart.
    """
    newest = dedupe_latest(inventory, [*INVENTORY_KEY, "ingest_date"], ["on_hand_qty", "safety_stock_qty"])
    whole = reduce(Column.__and__, [F.col(key).isNotNull() for key in INVENTORY_KEY])
    spread = F.when(F.col("sku").isNull(), F.xxhash64("on_hand_qty", "safety_stock_qty", "ingest_date"))
    copies = Window.partitionBy(*INVENTORY_KEY, "_spread").orderBy("ingest_date")
    measures = {"on_hand_qty": "on_hand", "is_below_safety": "below"}
    steps = newest.withColumn("_spread", spread).select(
        "snapshot_date", "plant_id", "ingest_date", "sku", *measures,
        F.row_number().over(copies).alias("copy"),
        *[F.when(whole, F.lag(column).over(copies)).alias(f"old_{name}") for column, name in measures.items()],
    )
    changes = [F.sum(((F.col("copy") == 1) & F.col("sku").isNotNull()).cast("int")).alias("skus")]
    for column, name in measures.items():
        amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        known = lambda c: F.col(c).isNotNull().cast("int")
        changes.append(F.sum(amount(column) - amount(f"old_{name}")).alias(name))
        changes.append(F.sum(known(column) - known(f"old_{name}")).alias(f"{name}_known"))
    daily = steps.groupBy("snapshot_date", "plant_id", "ingest_date").agg(*changes)

    by_day = Window.partitionBy("snapshot_date", "plant_id").orderBy("ingest_date")
    total = lambda name: F.sum(name).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    figures = daily.select(
        "snapshot_date", "plant_id", F.col("ingest_date").alias("known_from"),
        F.when(total("on_hand_known") > 0, total("on_hand")).alias("total_on_hand_qty"),
        F.when(total("below_known") > 0, total("below")).alias("skus_below_safety"),
        total("skus").alias("sku_count"),
    ).withColumn("pct_skus_below_safety", safe_ratio(F.col("skus_below_safety"), F.col("sku_count")))
    by_version = Window.partitionBy("snapshot_date", "plant_id").orderBy("known_from")
    shown = F.struct(*HEALTH_COLUMNS[2:])
    changed = figures.withColumn("_old", F.lag(shown).over(by_version)).where(~shown.eqNullSafe(F.col("_old")))
    return changed.select(
        "snapshot_date", "plant_id", "known_from", F.lead("known_from").over(by_version).alias("known_to"),
        *HEALTH_COLUMNS[2:],
    )


def inventory_trend(inventory: DataFrame, days: int = 7) -> DataFrame:
    """Per plant, SKU and snapshot: change since the previous snapshot, trailing mean, headroom.

    Expects one row per (plant, sku, date).  The trailing mean covers the
    pair's snapshots dated within the last ``days`` calendar days.  A difference
    outside the range of an int is NULL.
    """
    rows = inventory.where(
        F.col("plant_id").isNotNull() & F.col("sku").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    by_pair = Window.partitionBy("plant_id", "sku").orderBy("snapshot_date")
    trailing = (
        Window.partitionBy("plant_id", "sku")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
    return rows.select(
        "plant_id",
        "sku",
        "snapshot_date",
        "on_hand_qty",
        F.try_subtract("on_hand_qty", F.lag("on_hand_qty").over(by_pair)).alias("change"),
        F.avg("on_hand_qty").over(trailing).alias("trailing_mean"),
        F.try_subtract("on_hand_qty", "safety_stock_qty").alias("headroom"),
    )


def kpi_inventory_turnover(inventory: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per plant and calendar month with snapshots: units shipped over mean daily stock.

    Both sides are reduced to (plant, month) before the join, so the join is
    between two small aggregates.  Units are counted, as there is no cost.
    """
    daily = (
        inventory.where(F.col("snapshot_date").isNotNull())
        .withColumn("plant_id", clean_code("plant_id"))
        .groupBy("plant_id", "snapshot_date")
        .agg(F.sum("on_hand_qty").alias("day_on_hand"))
    )
    stock = daily.groupBy("plant_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.avg("day_on_hand").alias("avg_on_hand")
    )
    shipped = (
        deliveries.where(F.col("ship_ts").isNotNull())
        .groupBy("plant_id", F.trunc(F.to_date("ship_ts"), "month").alias("month"))
        .agg(F.sum("shipped_qty").alias("units"))
    )
    joined = stock.join(shipped, ["plant_id", "month"], "left")
    turnover = safe_ratio(F.col("units_shipped"), F.col("avg_on_hand"))
    return (
        joined.withColumn("units_shipped", F.coalesce(F.col("units"), F.lit(0)).cast("bigint"))
        .withColumn("turnover", turnover)
        .withColumn("days_on_hand", safe_ratio(F.dayofmonth(F.last_day("month")), F.col("turnover")))
        .select("plant_id", "month", "units_shipped", "avg_on_hand", "turnover", "days_on_hand")
    )


def inventory_projection(
    inventory: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    shipments: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Project network stock per SKU day by day from a snapshot, open orders and open demand.

    Start stock is the SKU's total on hand on ``start_date``.  For each day
    after it up to ``end_date``, receipts are open purchase orders expected
    that day and demand is the unshipped part of lines due that day (shipped
    meaning before the first projected day).  Stock never goes below zero:
    projected(d) = max(0, projected(d-1) + receipts(d) - demand(d)), and the
    uncovered demand is the shortage.
    """
    first_day = start_date + dt.timedelta(days=1)
    cutoff = dt.datetime.combine(first_day, dt.time(), tzinfo=dt.timezone.utc)
    start = (
        inventory.where((F.col("snapshot_date") == F.lit(start_date)) & F.col("on_hand_qty").isNotNull())
        .groupBy("sku")
        .agg(F.sum("on_hand_qty").cast("bigint").alias("start_qty"))
    )
    receipts = (
        orders.where(
            (clean_code("status") == "OPEN")
            & F.col("expected_delivery_date").between(F.lit(first_day), F.lit(end_date))
        )
        .groupBy("sku", F.col("expected_delivery_date").alias("day"))
        .agg(F.sum("order_qty").cast("bigint").alias("receipts"))
    )
    shipped = (
        shipments.distinct()
        .where(F.col("line_id").isNotNull() & (F.col("ship_ts") < F.lit(cutoff)))
        .groupBy("line_id")
        .agg(F.sum("shipped_qty").alias("shipped"))
    )
    due = lines.distinct().where(
        (F.col("ordered_qty") > 0) & F.to_date("due_ts").between(F.lit(first_day), F.lit(end_date))
    )
    demand = (
        due.join(shipped, "line_id", "left")
        .withColumn(
            "open_qty",
            F.col("ordered_qty") - F.least(F.coalesce(F.col("shipped"), F.lit(0)), F.col("ordered_qty")),
        )
        .groupBy("sku", F.to_date("due_ts").alias("day"))
        .agg(F.sum("open_qty").cast("bigint").alias("demand"))
    )
    calendar = start.select(
        "sku", "start_qty", F.explode(F.sequence(F.lit(first_day), F.lit(end_date))).alias("day")
    )
    daily = (
        calendar.join(receipts, ["sku", "day"], "left")
        .join(demand, ["sku", "day"], "left")
        .select(
            "sku",
            "day",
            "start_qty",
            F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
            F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        )
    )

    # With S(d) = start + running sum of (receipts - demand), the floored
    # recursion has the closed form projected(d) = S(d) - min(0, min S(1..d)),
    # so it runs as built-in running windows per SKU.
    running = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("start_qty") + F.sum(F.col("receipts") - F.col("demand")).over(running)
    projected = daily.withColumn("level", level).withColumn(
        "projected", F.col("level") - F.least(F.lit(0), F.min("level").over(running))
    )
    by_day = Window.partitionBy("sku").orderBy("day")
    previous = F.coalesce(F.lag("projected").over(by_day), F.col("start_qty"))
    return projected.select(
        "sku",
        "day",
        "receipts",
        "demand",
        F.col("projected").cast("bigint").alias("projected"),
        (F.col("projected") - (previous + F.col("receipts") - F.col("demand"))).cast("bigint").alias("shortage"),
    )


# Reference SQL (DuckDB, raw tables as views) for the inventory-health mart.
def _health_sql(rows: str) -> str:
    return f"""
SELECT snapshot_date, plant_id,
       CAST(sum(on_hand_qty) AS BIGINT) AS total_on_hand_qty,
       CAST(sum(is_below_safety) AS BIGINT) AS skus_below_safety,
       count(DISTINCT sku) AS sku_count,
       CAST(sum(is_below_safety) AS DOUBLE) / NULLIF(count(DISTINCT sku), 0) AS pct_skus_below_safety
FROM ({rows}) AS rows
GROUP BY snapshot_date, plant_id
"""


# Over every bronze copy, as the health KPI is defined.
INVENTORY_HEALTH_SQL = _health_sql(SILVER_INVENTORY_SQL)

INVENTORY_TREND_SQL = f"""
SELECT plant_id, sku, snapshot_date, on_hand_qty,
       CAST(on_hand_qty - lag(on_hand_qty) OVER pair AS INTEGER) AS change,
       avg(on_hand_qty) OVER (
           PARTITION BY plant_id, sku ORDER BY snapshot_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_mean,
       CAST(on_hand_qty - safety_stock_qty AS INTEGER) AS headroom
FROM ({LATEST_INVENTORY_SQL}) AS latest
WHERE plant_id IS NOT NULL AND sku IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW pair AS (PARTITION BY plant_id, sku ORDER BY snapshot_date)
"""

# The gold mart as the medallion refresh publishes it: health over the newest copies.
GOLD_INVENTORY_HEALTH_SQL = _health_sql(LATEST_INVENTORY_SQL)

# The gold mart worked out anew for each ingest day, over all copies landed by then.
HEALTH_RESTATEMENTS_SQL = f"""
WITH known AS (
    SELECT d.known_on, s.*
    FROM (SELECT DISTINCT CAST(ingest_date AS DATE) AS known_on FROM inventory_snapshot) AS d
    JOIN ({SILVER_INVENTORY_SQL}) AS s ON s.ingest_date <= d.known_on
), latest AS (
    SELECT * FROM known
    QUALIFY snapshot_date IS NULL OR plant_id IS NULL OR sku IS NULL OR row_number() OVER (
        PARTITION BY known_on, snapshot_date, plant_id, sku
        ORDER BY ingest_date DESC, on_hand_qty DESC NULLS LAST, safety_stock_qty DESC NULLS LAST) = 1
), marts AS (
    SELECT known_on, snapshot_date, plant_id,
           CAST(sum(on_hand_qty) AS BIGINT) AS total_on_hand_qty,
           CAST(sum(is_below_safety) AS BIGINT) AS skus_below_safety,
           count(DISTINCT sku) AS sku_count,
           CAST(sum(is_below_safety) AS DOUBLE) / NULLIF(count(DISTINCT sku), 0) AS pct_skus_below_safety
    FROM latest GROUP BY ALL
), versions AS (
    SELECT * FROM marts
    WINDOW published AS (PARTITION BY snapshot_date, plant_id ORDER BY known_on)
    QUALIFY row_number() OVER published = 1
         OR total_on_hand_qty IS DISTINCT FROM lag(total_on_hand_qty) OVER published
         OR skus_below_safety IS DISTINCT FROM lag(skus_below_safety) OVER published
         OR sku_count IS DISTINCT FROM lag(sku_count) OVER published
)
SELECT snapshot_date, plant_id, known_on AS known_from,
       lead(known_on) OVER (PARTITION BY snapshot_date, plant_id ORDER BY known_on) AS known_to,
       total_on_hand_qty, skus_below_safety, sku_count, pct_skus_below_safety
FROM versions
"""

INVENTORY_TURNOVER_SQL = f"""
WITH daily AS (
    SELECT upper(NULLIF(trim(plant_id), '')) AS plant_id, snapshot_date, sum(on_hand_qty) AS day_on_hand
    FROM ({LATEST_INVENTORY_SQL}) AS latest
    WHERE snapshot_date IS NOT NULL
    GROUP BY 1, 2
), stock AS (
    SELECT plant_id, date_trunc('month', snapshot_date) AS month, avg(day_on_hand) AS avg_on_hand
    FROM daily GROUP BY 1, 2
), shipped AS (
    SELECT plant_id, date_trunc('month', ship_ts) AS month, sum(shipped_qty) AS units
    FROM ({DELIVERIES_SQL}) AS deliveries
    WHERE ship_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.plant_id, CAST(s.month AS DATE) AS month, CAST(coalesce(u.units, 0) AS BIGINT) AS units_shipped,
       s.avg_on_hand,
       coalesce(u.units, 0) / NULLIF(s.avg_on_hand, 0) AS turnover,
       dayofmonth(last_day(s.month)) / NULLIF(coalesce(u.units, 0) / NULLIF(s.avg_on_hand, 0), 0) AS days_on_hand
FROM stock AS s
LEFT JOIN shipped AS u ON u.plant_id IS NOT DISTINCT FROM s.plant_id AND u.month = s.month
"""

# The projection at the jobs' window (start 2025-03-17, days up to
# 2025-03-31), written as the day-by-day recursion itself.
INVENTORY_PROJECTION_SQL = f"""
WITH RECURSIVE start AS (
    SELECT sku, sum(on_hand_qty) AS start_qty
    FROM ({LATEST_INVENTORY_SQL}) AS latest
    WHERE snapshot_date = DATE '2025-03-17' AND on_hand_qty IS NOT NULL
    GROUP BY sku
), calendar AS (
    SELECT sku, start_qty,
           CAST(unnest(generate_series(DATE '2025-03-18', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM start
), receipts AS (
    SELECT sku, expected_delivery_date AS day, sum(order_qty) AS receipts
    FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest
    WHERE upper(NULLIF(trim(status), '')) = 'OPEN'
    GROUP BY 1, 2
), shipped AS (
    SELECT line_id, sum(shipped_qty) AS shipped
    FROM (SELECT DISTINCT * FROM ({CONFORMED_SHIPMENTS_SQL}) AS conformed) AS shipments
    WHERE line_id IS NOT NULL AND ship_ts < TIMESTAMP '2025-03-18 00:00:00'
    GROUP BY 1
), demand AS (
    SELECT l.sku, CAST(l.due_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           sum(l.ordered_qty - least(coalesce(s.shipped, 0), l.ordered_qty)) AS demand
    FROM (SELECT DISTINCT * FROM demand_lines WHERE ordered_qty > 0) AS l
    LEFT JOIN shipped AS s ON s.line_id = l.line_id
    GROUP BY 1, 2
), daily AS (
    SELECT c.sku, c.day, c.start_qty, coalesce(r.receipts, 0) AS receipts, coalesce(d.demand, 0) AS demand,
           row_number() OVER (PARTITION BY c.sku ORDER BY c.day) AS n
    FROM calendar AS c
    LEFT JOIN receipts AS r ON r.sku = c.sku AND r.day = c.day
    LEFT JOIN demand AS d ON d.sku = c.sku AND d.day = c.day
), projection AS (
    SELECT sku, day, n, receipts, demand,
           greatest(0, start_qty + receipts - demand) AS projected,
           greatest(0, -(start_qty + receipts - demand)) AS shortage
    FROM daily WHERE n = 1
    UNION ALL
    SELECT d.sku, d.day, d.n, d.receipts, d.demand,
           greatest(0, p.projected + d.receipts - d.demand),
           greatest(0, -(p.projected + d.receipts - d.demand))
    FROM projection AS p JOIN daily AS d ON d.sku IS NOT DISTINCT FROM p.sku AND d.n = p.n + 1
)
SELECT sku, day, CAST(receipts AS BIGINT) AS receipts, CAST(demand AS BIGINT) AS demand,
       CAST(projected AS BIGINT) AS projected, CAST(shortage AS BIGINT) AS shortage
FROM projection
"""
