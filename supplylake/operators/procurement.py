"""Procurement marts: planned lead time and supplier spend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, safe_ratio
from supplylake.operators.silver import LATEST_PURCHASE_ORDERS_SQL

# Money is summed as an exact decimal and turned into a double once, so the
# result does not depend on how rows are split across tasks.  Costs that the
# decimal can't hold exactly are summed as doubles.
UNITS, COST = "decimal(11,0)", "decimal(20,6)"


def lead_time_orders(orders: DataFrame) -> DataFrame:
    """Non-cancelled orders with both dates, with ``lead_days`` and a cleansed supplier."""
    return orders.where(
        F.coalesce(clean_code("status") != "CANCELLED", F.lit(True))
        & F.col("order_date").isNotNull()
        & F.col("expected_delivery_date").isNotNull()
    ).select(
        clean_code("supplier_id").alias("supplier_id"),
        F.datediff("expected_delivery_date", "order_date").alias("lead_days"),
    )


def kpi_lead_time(orders: DataFrame) -> DataFrame:
    """Planned lead-time statistics per supplier, in days, with exact percentiles.

    Orders are first counted per (supplier, lead days), which combines
    map-side; the exact percentiles then weigh each distinct value by its
    count, so a supplier with most of the orders costs no more memory than
    its number of distinct lead times.
    """
    counts = lead_time_orders(orders).groupBy("supplier_id", "lead_days").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("supplier_id").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.min("lead_days").cast("int").alias("min_days"),
        (F.sum(F.col("lead_days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.percentile("lead_days", F.lit(0.5), F.col("n")).alias("median_days"),
        F.percentile("lead_days", F.lit(0.9), F.col("n")).alias("p90_days"),
        F.max("lead_days").cast("int").alias("max_days"),
    )


def approx_lead_time_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per supplier (observed values)."""
    return (
        lead_time_orders(orders)
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.percentile_approx("lead_days", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "supplier_id",
            "orders",
            F.col("q")[0].cast("int").alias("median_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def actual_lead_time(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier: days from order to last receipt beside the planned days, and late receipts.

    ``orders`` has the latest copy of each order; cancelled ones and those
    without an order date are left out.  Goods sent back and receipts without
    a date don't count.  As for planned lead times, orders are counted per
    supplier and number of days first.
    """
    arrived = (
        receipts.where(F.col("receipt_date").isNotNull() & (F.col("received_qty") > 0))
        .groupBy("cloud_po_id")
        .agg(F.max("receipt_date").alias("received"))
    )
    placed = orders.where(
        F.coalesce(clean_code("status") != "CANCELLED", F.lit(True)) & F.col("order_date").isNotNull()
    ).join(arrived, "cloud_po_id", "left")
    due = F.when(F.col("received").isNotNull(), F.col("expected_delivery_date"))
    counts = placed.groupBy(
        clean_code("supplier_id").alias("supplier_id"), F.datediff("received", "order_date").alias("days")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("received").alias("received_orders"),
        F.sum(F.datediff(due, "order_date")).alias("planned_days"),
        F.count(due).alias("planned_orders"),
        F.count_if(F.col("received") > due).alias("late_orders"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return counts.groupBy("supplier_id").agg(
        total("orders").alias("orders"),
        total("received_orders").alias("received_orders"),
        safe_ratio(F.sum("planned_days"), F.sum("planned_orders")).alias("mean_planned_days"),
        safe_ratio(F.sum(F.col("days") * F.col("received_orders")), F.sum("received_orders")).alias("mean_actual_days"),
        F.percentile("days", F.lit(0.5), F.col("received_orders")).alias("median_actual_days"),
        F.percentile("days", F.lit(0.9), F.col("received_orders")).alias("p90_actual_days"),
        total("late_orders").alias("late_orders"),
        safe_ratio(F.sum("late_orders"), F.sum("planned_orders")).alias("late_rate"),
    )


def purchase_order_trace(orders: DataFrame) -> DataFrame:
    """Per purchase order: the bronze files that delivered it.

    ``orders`` holds every silver copy with its ``ingest_date`` and
    ``source_file``.  The newest copy is the one that deduplication keeps.
    """
    per_file = orders.groupBy("cloud_po_id", "ingest_date", "source_file").agg(F.count(F.lit(1)).alias("copies"))
    return per_file.groupBy("cloud_po_id").agg(
        F.max_by("source_file", "ingest_date").alias("source_file"),
        F.min_by("source_file", "ingest_date").alias("first_source_file"),
        F.count("source_file").alias("files"),
        F.sum("copies").alias("copies"),
    )


def supplier_spend(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per supplier, over orders placed by ``as_of``: count, cancellation rate, spend and open value."""
    day = F.lit(as_of.date())
    cost = F.col("unit_cost_usd").try_cast(COST)
    fits = F.coalesce(cost.cast("double") == F.col("unit_cost_usd").cast("double"), F.lit(False))
    placed = orders.where(F.col("order_date") <= day).select(
        clean_code("supplier_id").alias("supplier_id"),
        clean_code("status").alias("status"),
        "expected_delivery_date",
        F.when(fits, F.col("order_qty").cast(UNITS) * cost).alias("value"),
        F.when(~fits, F.col("order_qty") * F.col("unit_cost_usd").cast("double")).alias("inexact"),
    )
    not_cancelled = F.coalesce(F.col("status") != "CANCELLED", F.lit(True))
    is_open = F.col("status") == "OPEN"

    def money(cond):
        exact = F.coalesce(F.sum(F.when(cond, F.col("value"))), F.lit(0)).cast("double")
        return exact + F.coalesce(F.sum(F.when(cond, F.col("inexact"))), F.lit(0.0))

    return placed.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        safe_ratio(F.count_if(F.col("status") == "CANCELLED"), F.count(F.lit(1))).alias("cancel_rate"),
        money(not_cancelled).alias("spend"),
        money(is_open).alias("open_value"),
        money(is_open & (F.col("expected_delivery_date") < day)).alias("overdue_open_value"),
    )


# Reference SQL (DuckDB, raw tables as views) for the procurement marts; the
# as-of date of the spend SQL is the default reporting date of the jobs.

LEAD_TIME_SQL = f"""
SELECT supplier_id, count(*) AS orders, min(lead_days) AS min_days, avg(lead_days) AS mean_days,
       quantile_cont(lead_days, 0.5) AS median_days, quantile_cont(lead_days, 0.9) AS p90_days,
       max(lead_days) AS max_days
FROM (
    SELECT {clean_code_sql('supplier_id')} AS supplier_id,
           CAST(expected_delivery_date - order_date AS INTEGER) AS lead_days
    FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest
    WHERE coalesce({clean_code_sql('status')} <> 'CANCELLED', TRUE)
      AND order_date IS NOT NULL AND expected_delivery_date IS NOT NULL
) AS orders
GROUP BY supplier_id
"""

SUPPLIER_SPEND_SQL = f"""
SELECT supplier_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'CANCELLED') / count(*) AS cancel_rate,
       coalesce(sum(value) FILTER (WHERE coalesce(status <> 'CANCELLED', TRUE)), 0) AS spend,
       coalesce(sum(value) FILTER (WHERE status = 'OPEN'), 0) AS open_value,
       coalesce(sum(value) FILTER (WHERE status = 'OPEN' AND expected_delivery_date < DATE '2025-04-05'), 0)
           AS overdue_open_value
FROM (
    SELECT {clean_code_sql('supplier_id')} AS supplier_id, {clean_code_sql('status')} AS status,
           expected_delivery_date, order_qty * unit_cost_usd AS value
    FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest
    WHERE order_date <= DATE '2025-04-05'
) AS placed
GROUP BY supplier_id
"""

ACTUAL_LEAD_TIME_SQL = f"""
WITH arrived AS (
    SELECT cloud_po_id, max(receipt_date) AS received
    FROM goods_receipts WHERE receipt_date IS NOT NULL AND received_qty > 0 GROUP BY 1
), placed AS (
    SELECT {clean_code_sql('supplier_id')} AS supplier_id, received, received - order_date AS days,
           CASE WHEN received IS NOT NULL THEN expected_delivery_date END AS due,
           expected_delivery_date - order_date AS planned_days
    FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest LEFT JOIN arrived USING (cloud_po_id)
    WHERE coalesce({clean_code_sql('status')} <> 'CANCELLED', TRUE) AND order_date IS NOT NULL
)
SELECT supplier_id, count(*) AS orders, count(received) AS received_orders,
       avg(planned_days) FILTER (WHERE due IS NOT NULL) AS mean_planned_days, avg(days) AS mean_actual_days,
       quantile_cont(days, 0.5) AS median_actual_days, quantile_cont(days, 0.9) AS p90_actual_days,
       count(*) FILTER (WHERE received > due) AS late_orders,
       count(*) FILTER (WHERE received > due) / NULLIF(count(due), 0) AS late_rate
FROM placed
GROUP BY supplier_id
"""

PURCHASE_ORDER_TRACE_SQL = """
SELECT cloud_po_id, strftime(max(ingest_date), 'oracle/purchase_orders/%Y/%m/%d/purchase_orders.csv') AS source_file,
       strftime(min(ingest_date), 'oracle/purchase_orders/%Y/%m/%d/purchase_orders.csv') AS first_source_file,
       count(DISTINCT ingest_date) AS files, count(*) AS copies
FROM purchase_orders
GROUP BY cloud_po_id
"""
