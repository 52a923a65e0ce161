"""Runnable jobs: each reads the lake's raw tables from a folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet file per
raw table (``<root>/<table>.parquet``).  Jobs that write tables put them in
a new folder under the cluster's shared checkpoint folder and return what
they read back, so the result reflects what was stored.  These folders go when
the session ends, so repeated runs don't fill the storage; only the external
table's data stay.  To keep tables, call the functions of ``medallion`` and
``gold`` with a lake folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code
from supplylake.operators import (
    fulfilment,
    history,
    inventory,
    logistics,
    maintenance,
    procurement,
    production,
    quality,
    recalls,
    silver,
    stock,
)
from supplylake.plans import gold, medallion, scorecards
from supplylake.session import configure, job_folder, scratch_folder
from supplylake.sources import lake
from supplylake.sources.feeds import PURCHASE_ORDERS, SILVER_INVENTORY_SCHEMA, SILVER_PURCHASE_ORDER_SCHEMA
from supplylake.sources.tables import read_table

AS_OF = dt.datetime(2025, 4, 5, tzinfo=dt.timezone.utc)
PROJECTION_START = dt.date(2025, 3, 17)
PROJECTION_END = dt.date(2025, 3, 31)
FORECAST_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


# ---------------------------------------------------------------- silver inputs


def typed_inventory(spark, root) -> DataFrame:
    return silver.silver_inventory(_t(spark, root, "inventory_snapshot"))


def latest_inventory(spark, root) -> DataFrame:
    return silver.dedupe_latest_inventory(typed_inventory(spark, root))


def counted_stock(spark, root) -> DataFrame:
    """Inventory rows that break no rule, the newest copy of each."""
    clean, _ = silver.split_quarantine(silver.cleanse_inventory(_t(spark, root, "inventory_snapshot")))
    return silver.dedupe_latest_inventory(clean.drop("reject_reasons"))


def typed_purchase_orders(spark, root) -> DataFrame:
    return silver.silver_purchase_orders(_t(spark, root, "purchase_orders"))


def latest_purchase_orders(spark, root) -> DataFrame:
    return silver.dedupe_latest_purchase_orders(typed_purchase_orders(spark, root))


def shipments(spark, root) -> DataFrame:
    return silver.conform_shipments(_t(spark, root, "shipments"))


def production_orders(spark, root) -> DataFrame:
    return silver.conform_production_orders(_t(spark, root, "production_orders"))


def readings(spark, root) -> DataFrame:
    return production.unique_readings(_t(spark, root, "press_telemetry"))


def deliveries(spark, root, as_of=AS_OF) -> DataFrame:
    return fulfilment.shipment_delivery(shipments(spark, root), _t(spark, root, "shipment_events"), as_of)


def product_history(spark, root) -> DataFrame:
    return history.scd2_product(history.product_observations(_t(spark, root, "product_changes")))


def supplier_history(spark, root) -> DataFrame:
    return history.scd2_supplier(history.supplier_observations(_t(spark, root, "purchase_orders")))


# ---------------------------------------------------------------- layered loads


def silver_inventory_job(spark, root) -> DataFrame:
    """Typed bronze inventory, one row per bronze row, written by snapshot date."""
    path = scratch_folder(spark, "silver_inventory") + "/silver/inventory_snapshot"
    return medallion.write_silver_inventory(spark, typed_inventory(spark, root), path)


def below_safety_flag_job(spark, root) -> DataFrame:
    return typed_inventory(spark, root).select(
        "snapshot_date", "plant_id", "sku", "on_hand_qty", "safety_stock_qty", "is_below_safety"
    )


def silver_purchase_orders_job(spark, root) -> DataFrame:
    """Typed bronze purchase orders, every copy kept, written by order date."""
    path = scratch_folder(spark, "silver_purchase_orders") + "/silver/purchase_orders"
    return medallion.write_silver_purchase_orders(spark, typed_purchase_orders(spark, root), path)


def kpi_inventory_health_job(spark, root) -> DataFrame:
    """The inventory-health KPI over every bronze copy, without deduplication."""
    return inventory.kpi_inventory_health(typed_inventory(spark, root))


def approx_inventory_health_job(spark, root) -> DataFrame:
    return inventory.approx_inventory_health(latest_inventory(spark, root))


def dedupe_latest_inventory_job(spark, root) -> DataFrame:
    return latest_inventory(spark, root)


def dedupe_latest_purchase_orders_job(spark, root) -> DataFrame:
    return latest_purchase_orders(spark, root)


def _refresh(spark, root, lake_root: str):
    view = medallion.medallion_refresh(
        spark, _t(spark, root, "inventory_snapshot"), _t(spark, root, "purchase_orders"), lake_root
    )
    return lake_root, view


def medallion_refresh_job(spark, root) -> DataFrame:
    """Silver and gold rebuilt from bronze in one job; returns the gold view."""
    return _refresh(spark, root, scratch_folder(spark, "medallion_refresh"))[1]


def gold_serving_view_job(spark, root) -> DataFrame:
    _refresh(spark, root, scratch_folder(spark, "gold_serving_view"))
    return spark.sql(f"SELECT * FROM {medallion.GOLD_VIEW}")


def external_table_register_job(spark, root) -> DataFrame:
    lake_root, _ = _refresh(spark, root, job_folder(spark, "external_table_register"))
    return lake.register_external_table(spark, "gold_inventory_health_table", f"{lake_root}/gold/kpi_inventory_health")


def incremental_partition_upsert_job(spark, root) -> DataFrame:
    """Daily upserts of typed inventory in ingest order, then one day replayed.

    The typed rows are staged once by ingest day, as bronze lands them, so
    each day's batch reads only its own partition.
    """
    folder = scratch_folder(spark, "incremental_partition_upsert")
    lake.partitioned_parquet_overwrite(typed_inventory(spark, root), f"{folder}/batches", "ingest_date")
    rows = lake.read_partitioned(spark, f"{folder}/batches", SILVER_INVENTORY_SCHEMA)
    days = sorted(r[0] for r in rows.select("ingest_date").distinct().collect())
    order = days + days[len(days) // 2 : len(days) // 2 + 1]
    return medallion.upsert_inventory_days(spark, rows, f"{folder}/silver/inventory_snapshot", order)


def csv_export_job(spark, root) -> DataFrame:
    """Latest purchase orders exported as header CSV and read back."""
    cols = [f.name for f in SILVER_PURCHASE_ORDER_SCHEMA.fields if f.name != "ingest_date"]
    path = scratch_folder(spark, "csv_export") + "/export/purchase_orders"
    lake.csv_export(latest_purchase_orders(spark, root), path, cols)
    schema = SILVER_PURCHASE_ORDER_SCHEMA.__class__([f for f in SILVER_PURCHASE_ORDER_SCHEMA.fields if f.name in cols])
    return lake.csv_read(spark, path, schema)


def jsonl_round_trip_job(spark, root) -> DataFrame:
    events = _t(spark, root, "shipment_events")
    path = scratch_folder(spark, "jsonl_round_trip") + "/shipment_events"
    lake.jsonl_write(events, path)
    return lake.jsonl_read(spark, path, events.schema)


def load_lineage_job(spark, root) -> DataFrame:
    return quality.load_lineage(_t(spark, root, "inventory_snapshot"), latest_inventory(spark, root))


def _quarantine(spark, cleansed: DataFrame, job: str, day: str | None, by: str) -> DataFrame:
    """Write clean rows to silver and rejected rows to quarantine, both by date, in one pass.

    ``by`` is the partition column; ``day`` names the time it is taken from, if
    it is not a column itself.
    """
    folder = scratch_folder(spark, job)
    rows = cleansed if day is None else cleansed.withColumn(by, F.to_date(day))
    zone = F.when(F.size("reject_reasons") == 0, "silver").otherwise("quarantine")
    lake.partitioned_parquet_overwrite(rows.withColumn("zone", zone), folder, "zone", by)
    return lake.read_partitioned(spark, folder, cleansed.schema)


def _with_reject_report(spark, cleansed: DataFrame, job: str, reasons: tuple[str, ...]) -> DataFrame:
    """``cleansed``, after writing how many of its rows each reason rejects."""
    quality.reject_report(cleansed, reasons).write.parquet(scratch_folder(spark, job) + "/rule_report")
    return cleansed


def cleanse_quarantine_inventory_job(spark, root) -> DataFrame:
    cleansed = silver.cleanse_inventory(_t(spark, root, "inventory_snapshot"))
    return _quarantine(spark, cleansed, "cleanse_quarantine_inventory", None, "snapshot_date")


def cleanse_quarantine_purchase_orders_job(spark, root) -> DataFrame:
    cleansed = silver.cleanse_purchase_orders(_t(spark, root, "purchase_orders"))
    return _quarantine(spark, cleansed, "cleanse_quarantine_purchase_orders", None, "order_date")


def cleanse_quarantine_production_orders_job(spark, root) -> DataFrame:
    """Production orders split into silver and quarantine, with a rule report."""
    cleansed = silver.cleanse_production_orders(_t(spark, root, "production_orders"))
    stored = _quarantine(spark, cleansed, "cleanse_quarantine_production_orders", "start_ts", "start_date")
    return _with_reject_report(spark, stored, "production_order_rules", silver.PRODUCTION_ORDER_REASONS)


def cleanse_quarantine_shipments_job(spark, root) -> DataFrame:
    """Shipments split into silver and quarantine, with a rule report."""
    cleansed = silver.cleanse_shipments(_t(spark, root, "shipments"))
    stored = _quarantine(spark, cleansed, "cleanse_quarantine_shipments", "ship_ts", "ship_date")
    return _with_reject_report(spark, stored, "shipment_rules", silver.SHIPMENT_REASONS)


def _stored_by_day(spark, rows: DataFrame, job: str, time: str) -> DataFrame:
    path = scratch_folder(spark, job)
    lake.partitioned_parquet_overwrite(rows.withColumn("day", F.to_date(time)), path, "day")
    return lake.read_partitioned(spark, path, rows.schema)


def silver_press_telemetry_job(spark, root) -> DataFrame:
    """Silver press readings, one row per press and time, by UTC date."""
    rows = silver.merge_reading_copies(_t(spark, root, "press_telemetry"))
    return _stored_by_day(spark, rows, "silver_press_telemetry", "ts")


def silver_shipment_events_job(spark, root) -> DataFrame:
    """Silver shipment events, one row per event, by UTC date."""
    rows = silver.merge_event_copies(_t(spark, root, "shipment_events"))
    return _stored_by_day(spark, rows, "silver_shipment_events", "event_ts")


def purchase_order_trace_job(spark, root) -> DataFrame:
    """Dated bronze copies of purchase orders, silver rows that name them, and each order's files."""
    folder = scratch_folder(spark, "purchase_order_trace")
    lake.bronze_dated_copy(_t(spark, root, "purchase_orders"), f"{folder}/bronze", PURCHASE_ORDERS)
    bronze = lake.bronze_glob_scan(spark, f"{folder}/bronze", PURCHASE_ORDERS)
    rows = bronze.withColumn("source_file", lake.source_file(PURCHASE_ORDERS))
    typed = silver.silver_purchase_orders(rows, "source_file")
    lake.partitioned_parquet_overwrite(typed, f"{folder}/silver", "order_date")
    return procurement.purchase_order_trace(lake.read_partitioned(spark, f"{folder}/silver", typed.schema))


def conform_production_orders_job(spark, root) -> DataFrame:
    rows = production_orders(spark, root)
    path = scratch_folder(spark, "conform_production_orders") + "/silver/production_orders"
    lake.partitioned_parquet_overwrite(rows.withColumn("start_date", F.to_date("start_ts")), path, "start_date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def conform_shipments_job(spark, root) -> DataFrame:
    rows = shipments(spark, root)
    path = scratch_folder(spark, "conform_shipments") + "/silver/shipments"
    lake.partitioned_parquet_overwrite(rows.withColumn("ship_date", F.to_date("ship_ts")), path, "ship_date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def conform_products_job(spark, root) -> DataFrame:
    return silver.conform_products(_t(spark, root, "products"))


def conform_plants_job(spark, root) -> DataFrame:
    return silver.conform_plants(_t(spark, root, "plants"))


def conform_dimensions_shipments_job(spark, root) -> DataFrame:
    out = silver.conform_dimensions(
        shipments(spark, root),
        silver.conform_plants(_t(spark, root, "plants")),
        silver.conform_products(_t(spark, root, "products")),
        ts="ship_ts",
        local_date="ship_local_date",
    )
    return out.select(
        "shipment_id", "plant_id", "sku", "carrier", "shipped_qty", "ship_ts", "line_id",
        "plant_name", "region", "timezone", "product_name", "category", "ship_local_date",
    )


# ---------------------------------------------------------------- data quality


def dq_orphan_events_job(spark, root) -> DataFrame:
    events = _t(spark, root, "shipment_events").select(clean_code("shipment_id").alias("shipment_id"))
    return quality.dq_orphan_keys(events, shipments(spark, root), ["shipment_id"])


def dq_orphan_shipment_lines_job(spark, root) -> DataFrame:
    return quality.dq_orphan_keys(shipments(spark, root), _t(spark, root, "demand_lines"), ["line_id"])


def dq_orphan_inventory_skus_job(spark, root) -> DataFrame:
    clean, _ = silver.split_quarantine(silver.cleanse_inventory(_t(spark, root, "inventory_snapshot")))
    products = silver.conform_products(_t(spark, root, "products"))
    return quality.dq_orphan_keys(clean, products, ["sku"], ["plant_id", "sku"])


PURCHASE_ORDER_RULES = (
    quality.Rule("order_qty_not_null", "not_null", ("order_qty",)),
    quality.Rule("order_qty_range", "range", ("order_qty",), lower=1, upper=100000),
    quality.Rule("status_allowed", "allowed", ("status",), values=silver.PURCHASE_ORDER_STATUSES),
    quality.Rule("date_order", "check", predicate="expected_delivery_date >= order_date"),
    quality.Rule("unit_cost_not_null", "not_null", ("unit_cost_usd",)),
    quality.Rule("unique_po_per_ingest", "unique", ("cloud_po_id", "ingest_date")),
)


def dq_rule_report_purchase_orders_job(spark, root) -> DataFrame:
    rows = silver.cleanse_purchase_orders(_t(spark, root, "purchase_orders"))
    return quality.dq_rule_report(rows, PURCHASE_ORDER_RULES)


def dq_drift_inventory_job(spark, root) -> DataFrame:
    rows = latest_inventory(spark, root).where(F.col("snapshot_date").isNotNull())
    metrics = {
        "row_count": F.count(F.lit(1)),
        "null_rate_on_hand": F.avg(F.col("on_hand_qty").isNull().cast("int")),
        "mean_on_hand": F.avg("on_hand_qty"),
    }
    return quality.dq_drift(rows, "snapshot_date", metrics, lookback=7, tolerance=0.2)


def run_log_alerts_job(spark, root) -> DataFrame:
    runs = _t(spark, root, "pipeline_runs")
    short = F.col("pipeline").startswith("ingest_") | F.col("pipeline").startswith("land_")
    gap_limit = F.when(short, F.lit(2 * 3600)).otherwise(F.lit(6 * 3600))
    return quality.pipeline_run_alerts(runs, 900, gap_limit)


# ---------------------------------------------------------------- history


def scd2_supplier_job(spark, root) -> DataFrame:
    """Supplier history written with its observation log; returns the history table."""
    folder = scratch_folder(spark, "scd2_supplier")
    obs = history.supplier_observations(_t(spark, root, "purchase_orders"))
    obs.write.mode("overwrite").parquet(f"{folder}/supplier_observations")
    stored = spark.read.parquet(f"{folder}/supplier_observations")
    history.scd2_supplier(stored).write.mode("overwrite").parquet(f"{folder}/supplier_history")
    return spark.read.parquet(f"{folder}/supplier_history")


def scd2_product_job(spark, root) -> DataFrame:
    folder = scratch_folder(spark, "scd2_product")
    product_history(spark, root).write.mode("overwrite").parquet(f"{folder}/product_history")
    return spark.read.parquet(f"{folder}/product_history")


def scd2_incremental_merge_job(spark, root) -> DataFrame:
    """Product history kept up by dated batches, including a late and a replayed one."""
    folder = scratch_folder(spark, "scd2_incremental_merge")
    obs = history.product_observations(_t(spark, root, "product_changes"))
    dates = sorted(r[0] for r in obs.select("obs_date").distinct().collect())
    order = dates[:1] + dates[2:] + dates[1:2] + dates[2:3] if len(dates) >= 3 else dates
    for i, day in enumerate(order):
        batch = obs.where(F.col("obs_date") == F.lit(day))
        medallion.merge_observations(spark, batch, folder, "sku", history.scd2_product)
    schema = history.scd2_product(obs).schema
    return lake.read_partitioned(spark, f"{folder}/history", schema)


def scd2_as_of_supplier_join_job(spark, root) -> DataFrame:
    facts = latest_purchase_orders(spark, root).select(
        "cloud_po_id", clean_code("supplier_id").alias("supplier_id"), "order_date"
    )
    hist = supplier_history(spark, root).select(
        "supplier_id",
        "version",
        "valid_from",
        "valid_to",
        F.col("supplier_name").alias("hist_supplier_name"),
        F.col("supplier_country").alias("hist_supplier_country"),
    )
    return history.as_of_join(facts, hist, "supplier_id", "order_date").select(
        "cloud_po_id", "supplier_id", "order_date", "version", "hist_supplier_name", "hist_supplier_country"
    )


def scd2_as_of_product_join_job(spark, root) -> DataFrame:
    facts = latest_inventory(spark, root).select(
        "snapshot_date", "plant_id", clean_code("sku").alias("sku"), "on_hand_qty"
    )
    hist = product_history(spark, root).select("sku", "version", "valid_from", "valid_to", "product_name", "category")
    return history.as_of_join(facts, hist, "sku", "snapshot_date").select(
        "snapshot_date", "plant_id", "sku", "on_hand_qty", "version", "product_name", "category"
    )


# ---------------------------------------------------------------- production and sensors


def telemetry_anomalies_job(spark, root) -> DataFrame:
    return production.telemetry_anomalies(readings(spark, root))


def telemetry_daily_job(spark, root) -> DataFrame:
    return production.telemetry_daily(readings(spark, root)).select(
        "press_id", "day", "plant_id", "readings", "hours_covered", "anomalies",
        "min_temp", "mean_temp", "max_temp", "min_vib", "mean_vib", "max_vib",
    )


def production_anomaly_overlap_job(spark, root) -> DataFrame:
    anomalies = production.telemetry_anomalies(readings(spark, root))
    return production.production_anomaly_overlap(production_orders(spark, root), anomalies)


def production_yield_job(spark, root) -> DataFrame:
    return production.production_yield(production_orders(spark, root))


def approx_telemetry_quantiles_job(spark, root) -> DataFrame:
    return production.approx_telemetry_quantiles(readings(spark, root))


def approx_active_presses_job(spark, root) -> DataFrame:
    return production.approx_active_presses(_t(spark, root, "press_telemetry"))


# ---------------------------------------------------------------- logistics and fulfilment


def shipment_latest_status_job(spark, root) -> DataFrame:
    return logistics.shipment_latest_status(_t(spark, root, "shipment_events"), AS_OF)


def shipment_status_dwell_job(spark, root) -> DataFrame:
    return logistics.shipment_status_dwell(_t(spark, root, "shipment_events"))


def shipment_delivery_job(spark, root) -> DataFrame:
    return deliveries(spark, root).drop("destination_dc")


def kpi_otif_job(spark, root) -> DataFrame:
    return fulfilment.kpi_otif(_t(spark, root, "demand_lines"), deliveries(spark, root), AS_OF)


def kpi_fill_rate_job(spark, root) -> DataFrame:
    return fulfilment.kpi_fill_rate(_t(spark, root, "demand_lines"), shipments(spark, root), AS_OF)


def kpi_backorder_aging_job(spark, root) -> DataFrame:
    return fulfilment.kpi_backorder_aging(_t(spark, root, "demand_lines"), shipments(spark, root), AS_OF)


def carrier_performance_job(spark, root) -> DataFrame:
    return logistics.carrier_performance(deliveries(spark, root))


def lane_performance_job(spark, root) -> DataFrame:
    return logistics.lane_performance(deliveries(spark, root))


# ---------------------------------------------------------------- inventory and procurement marts


def inventory_trend_job(spark, root) -> DataFrame:
    return inventory.inventory_trend(latest_inventory(spark, root))


def kpi_inventory_turnover_job(spark, root) -> DataFrame:
    return inventory.kpi_inventory_turnover(latest_inventory(spark, root), deliveries(spark, root))


def inventory_projection_job(spark, root) -> DataFrame:
    return inventory.inventory_projection(
        latest_inventory(spark, root),
        latest_purchase_orders(spark, root),
        _t(spark, root, "demand_lines"),
        shipments(spark, root),
        PROJECTION_START,
        PROJECTION_END,
    )


def kpi_lead_time_job(spark, root) -> DataFrame:
    return procurement.kpi_lead_time(latest_purchase_orders(spark, root))


def approx_lead_time_quantiles_job(spark, root) -> DataFrame:
    return procurement.approx_lead_time_quantiles(latest_purchase_orders(spark, root))


def supplier_spend_job(spark, root) -> DataFrame:
    return procurement.supplier_spend(latest_purchase_orders(spark, root), AS_OF)


def supplier_scorecard_job(spark, root) -> DataFrame:
    orders = latest_purchase_orders(spark, root)
    return scorecards.supplier_scorecard(
        procurement.supplier_spend(orders, AS_OF),
        procurement.kpi_lead_time(orders),
        supplier_history(spark, root),
    )


def plant_daily_scorecard_job(spark, root) -> DataFrame:
    """Plant scorecard; the gold health rows are planned here, not rewritten to the lake.

    They are the rows the medallion refresh publishes (health over the newest
    copy of each snapshot key), so the scorecard needs no silver or gold writes.
    """
    health = inventory.kpi_inventory_health(latest_inventory(spark, root))
    return scorecards.plant_daily_scorecard(
        health,
        production.production_yield(production_orders(spark, root)),
        production.telemetry_daily(readings(spark, root)),
    )


def actual_lead_time_job(spark, root) -> DataFrame:
    receipts = _t(spark, root, "goods_receipts")
    return procurement.actual_lead_time(latest_purchase_orders(spark, root), receipts)


def inventory_value_turnover_job(spark, root) -> DataFrame:
    sent = shipments(spark, root).where(F.col("ship_ts") <= F.lit(AS_OF))
    return stock.inventory_value_turnover(latest_inventory(spark, root), sent, _t(spark, root, "standard_costs"))


def stock_allocation_job(spark, root) -> DataFrame:
    return stock.stock_allocation(
        counted_stock(spark, root), _t(spark, root, "demand_lines"), shipments(spark, root), PROJECTION_START
    )


def stock_reconciliation_job(spark, root) -> DataFrame:
    return stock.stock_reconciliation(
        counted_stock(spark, root),
        production_orders(spark, root),
        _t(spark, root, "goods_receipts"),
        shipments(spark, root),
    )


def press_scrap_impact_job(spark, root) -> DataFrame:
    anomalies = production.telemetry_anomalies(readings(spark, root))
    return maintenance.press_scrap_impact(production_orders(spark, root), _t(spark, root, "order_presses"), anomalies)


def press_anomaly_forecast_job(spark, root) -> DataFrame:
    return maintenance.press_anomaly_forecast(readings(spark, root), FORECAST_START)


def recall_trace_job(spark, root) -> DataFrame:
    """Shipments with tires that a press made while its readings were anomalous."""
    anomalies = production.telemetry_anomalies(readings(spark, root))
    runs = recalls.production_runs(production_orders(spark, root), _t(spark, root, "order_presses"), anomalies)
    return recalls.recall_trace(runs, shipments(spark, root))


def gold_restatements_job(spark, root) -> DataFrame:
    return inventory.health_restatements(typed_inventory(spark, root))


def late_shipment_forecast_job(spark, root) -> DataFrame:
    return logistics.late_shipment_forecast(deliveries(spark, root), FORECAST_START)


def gold_kpi_refresh_job(spark, root) -> DataFrame:
    """All silver tables and gold marts rebuilt, with their headline figures in one table."""
    names = ("inventory_snapshot", "purchase_orders", "demand_lines", "shipments", "shipment_events")
    feeds = {name: _t(spark, root, name) for name in names}
    return gold.gold_refresh(spark, feeds, scratch_folder(spark, "gold_kpi_refresh"), AS_OF)
