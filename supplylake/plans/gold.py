"""All gold marts rebuilt from the raw feeds in one job, with one table of headline figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.operators import fulfilment, inventory, procurement, silver
from supplylake.plans import medallion
from supplylake.sources.feeds import SILVER_INVENTORY_SCHEMA, SILVER_PURCHASE_ORDER_SCHEMA
from supplylake.sources.lake import read_partitioned

# KPI name: mart, the mart's entity column, its date column if it has one, and the figure
HEADLINES = {
    "pct_skus_below_safety": ("inventory_health", "plant_id", "snapshot_date", "pct_skus_below_safety"),
    "otif_rate": ("otif", "plant_id", None, "otif_rate"),
    "unit_fill_rate": ("fill_rate", "plant_id", None, "unit_fill_rate"),
    "turnover": ("inventory_turnover", "plant_id", "month", "turnover"),
    "median_lead_days": ("lead_time", "supplier_id", None, "median_days"),
    "backorder_units": ("backorder_aging", "plant_id", None, "open_units"),
}


def gold_refresh(spark: SparkSession, feeds: dict[str, DataFrame], lake_root: str, as_of: dt.datetime) -> DataFrame:
    """Replace silver, the six gold marts and the KPI table under ``lake_root``; returns the KPI table.

    ``feeds`` maps ``inventory_snapshot``, ``purchase_orders``,
    ``demand_lines``, ``shipments`` and ``shipment_events`` to their raw rows.
    Marts are computed from silver as written and KPIs from marts as written,
    so the figures always agree.  Whole tables are replaced: dates and plants
    that have left the feeds leave the marts too.
    """

    def stored(rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{lake_root}/{path}")
        return spark.read.schema(rows.schema).parquet(f"{lake_root}/{path}")

    health = medallion.medallion_refresh(spark, feeds["inventory_snapshot"], feeds["purchase_orders"], lake_root)
    stock = read_partitioned(spark, f"{lake_root}/silver/inventory_snapshot", SILVER_INVENTORY_SCHEMA)
    orders = read_partitioned(spark, f"{lake_root}/silver/purchase_orders", SILVER_PURCHASE_ORDER_SCHEMA)
    lines = stored(feeds["demand_lines"].distinct(), "silver/demand_lines")
    shipments = stored(silver.conform_shipments(feeds["shipments"]), "silver/shipments")
    events = stored(silver.merge_event_copies(feeds["shipment_events"]), "silver/shipment_events")
    deliveries = stored(fulfilment.shipment_delivery(shipments, events, as_of), "silver/deliveries")

    marts = {
        "otif": fulfilment.kpi_otif(lines, deliveries, as_of),
        "fill_rate": fulfilment.kpi_fill_rate(lines, shipments, as_of),
        "inventory_turnover": inventory.kpi_inventory_turnover(stock, deliveries),
        "lead_time": procurement.kpi_lead_time(orders),
        "backorder_aging": fulfilment.kpi_backorder_aging(lines, shipments, as_of),
    }
    gold = {"inventory_health": health} | {name: stored(mart, f"gold/{name}") for name, mart in marts.items()}
    # the only mart with several rows per plant: its age buckets are summed
    gold["backorder_aging"] = gold["backorder_aging"].groupBy("plant_id").agg(F.sum("open_units").alias("open_units"))
    figures = [
        gold[mart].select(
            F.lit(kpi).alias("kpi"),
            F.col(entity).alias("entity_id"),
            (F.col(period) if period else F.lit(None)).cast("date").alias("period"),
            F.col(figure).cast("double").alias("value"),
        )
        for kpi, (mart, entity, period, figure) in HEADLINES.items()
    ]
    return stored(reduce(DataFrame.unionByName, figures), "gold/kpis")


# Reference SQL (DuckDB, raw tables as views), at the default reporting time of the jobs.

KPI_SQL = f"""
SELECT 'pct_skus_below_safety' AS kpi, plant_id AS entity_id, snapshot_date AS period, pct_skus_below_safety AS value
FROM ({inventory.GOLD_INVENTORY_HEALTH_SQL}) AS health
UNION ALL SELECT 'otif_rate', plant_id, NULL, otif_rate FROM ({fulfilment.OTIF_SQL}) AS otif
UNION ALL SELECT 'unit_fill_rate', plant_id, NULL, unit_fill_rate FROM ({fulfilment.FILL_RATE_SQL}) AS fill_rate
UNION ALL SELECT 'turnover', plant_id, month, turnover FROM ({inventory.INVENTORY_TURNOVER_SQL}) AS turnover
UNION ALL SELECT 'median_lead_days', supplier_id, NULL, median_days FROM ({procurement.LEAD_TIME_SQL}) AS lead_time
UNION ALL SELECT 'backorder_units', plant_id, NULL, sum(open_units)
FROM ({fulfilment.BACKORDER_AGING_SQL}) AS backorders GROUP BY plant_id
"""
