"""Every job with a SQL statement of its result equals that SQL in DuckDB.

Each job runs on the sf0.01 tables and on the small odd tables, which carry
NULLs, repeated rows, repeated keys and malformed text.
"""

from __future__ import annotations

import pytest

from supplylake.operators import (
    fulfilment,
    history,
    inventory,
    logistics,
    maintenance,
    procurement,
    production,
    quality,
    silver,
    stock,
)
from supplylake.plans import gold, jobs, scorecards
from supplylake.sources import lake

from .compare import assert_same_rows
from .conftest import duck

CASES = {
    "silver_inventory": (jobs.silver_inventory_job, silver.SILVER_INVENTORY_SQL),
    "below_safety_flag": (jobs.below_safety_flag_job, silver.BELOW_SAFETY_FLAG_SQL),
    "silver_purchase_orders": (jobs.silver_purchase_orders_job, silver.SILVER_PURCHASE_ORDERS_SQL),
    "dedupe_latest_purchase_orders": (jobs.dedupe_latest_purchase_orders_job, silver.LATEST_PURCHASE_ORDERS_SQL),
    "dedupe_latest_inventory": (jobs.dedupe_latest_inventory_job, silver.LATEST_INVENTORY_SQL),
    "inventory_trend": (jobs.inventory_trend_job, inventory.INVENTORY_TREND_SQL),
    "scd2_product": (jobs.scd2_product_job, history.PRODUCT_HISTORY_SQL),
    "scd2_incremental_merge": (jobs.scd2_incremental_merge_job, history.PRODUCT_HISTORY_SQL),
    "scd2_supplier": (jobs.scd2_supplier_job, history.SUPPLIER_HISTORY_SQL),
    "scd2_as_of_supplier_join": (jobs.scd2_as_of_supplier_join_job, history.SUPPLIER_AS_OF_SQL),
    "scd2_as_of_product_join": (jobs.scd2_as_of_product_join_job, history.PRODUCT_AS_OF_SQL),
    "medallion_refresh": (jobs.medallion_refresh_job, inventory.GOLD_INVENTORY_HEALTH_SQL),
    "gold_serving_view": (jobs.gold_serving_view_job, inventory.GOLD_INVENTORY_HEALTH_SQL),
    "external_table_register": (jobs.external_table_register_job, inventory.GOLD_INVENTORY_HEALTH_SQL),
    "incremental_partition_upsert": (jobs.incremental_partition_upsert_job, silver.UPSERTED_INVENTORY_SQL),
    "csv_export": (jobs.csv_export_job, silver.PURCHASE_ORDER_EXPORT_SQL),
    "jsonl_round_trip": (jobs.jsonl_round_trip_job, lake.SHIPMENT_EVENTS_ROUND_TRIP_SQL),
    "load_lineage": (jobs.load_lineage_job, quality.LOAD_LINEAGE_SQL),
    "production_anomaly_overlap": (jobs.production_anomaly_overlap_job, production.ANOMALY_OVERLAP_SQL),
    "kpi_inventory_turnover": (jobs.kpi_inventory_turnover_job, inventory.INVENTORY_TURNOVER_SQL),
    "run_log_alerts": (jobs.run_log_alerts_job, quality.RUN_ALERTS_SQL),
    "supplier_scorecard": (jobs.supplier_scorecard_job, scorecards.SUPPLIER_SCORECARD_SQL),
    "plant_daily_scorecard": (jobs.plant_daily_scorecard_job, scorecards.PLANT_DAILY_SCORECARD_SQL),
    "inventory_projection": (jobs.inventory_projection_job, inventory.INVENTORY_PROJECTION_SQL),
    "cleanse_quarantine_inventory": (jobs.cleanse_quarantine_inventory_job, silver.CLEANSED_INVENTORY_SQL),
    "cleanse_quarantine_purchase_orders": (
        jobs.cleanse_quarantine_purchase_orders_job,
        silver.CLEANSED_PURCHASE_ORDERS_SQL,
    ),
    "dq_rule_report_purchase_orders": (jobs.dq_rule_report_purchase_orders_job, quality.PURCHASE_ORDER_RULE_REPORT_SQL),
    "dq_orphan_inventory_skus": (jobs.dq_orphan_inventory_skus_job, quality.ORPHAN_INVENTORY_SKUS_SQL),
    "dq_drift_inventory": (jobs.dq_drift_inventory_job, quality.INVENTORY_DRIFT_SQL),
    "conform_dimensions_shipments": (jobs.conform_dimensions_shipments_job, silver.SHIPMENT_DIMENSIONS_SQL),
    "conform_production_orders": (jobs.conform_production_orders_job, silver.CONFORMED_PRODUCTION_ORDERS_SQL),
    "conform_shipments": (jobs.conform_shipments_job, silver.CONFORMED_SHIPMENTS_SQL),
    "conform_products": (jobs.conform_products_job, silver.CONFORMED_PRODUCTS_SQL),
    "conform_plants": (jobs.conform_plants_job, silver.CONFORMED_PLANTS_SQL),
    "kpi_inventory_health": (jobs.kpi_inventory_health_job, inventory.INVENTORY_HEALTH_SQL),
    "telemetry_anomalies": (jobs.telemetry_anomalies_job, production.TELEMETRY_ANOMALIES_SQL),
    "telemetry_daily": (jobs.telemetry_daily_job, production.TELEMETRY_DAILY_SQL),
    "production_yield": (jobs.production_yield_job, production.PRODUCTION_YIELD_SQL),
    "kpi_lead_time": (jobs.kpi_lead_time_job, procurement.LEAD_TIME_SQL),
    "supplier_spend": (jobs.supplier_spend_job, procurement.SUPPLIER_SPEND_SQL),
    "shipment_latest_status": (jobs.shipment_latest_status_job, logistics.LATEST_SHIPMENT_STATUS_SQL),
    "shipment_status_dwell": (jobs.shipment_status_dwell_job, logistics.STATUS_DWELL_SQL),
    "shipment_delivery": (jobs.shipment_delivery_job, fulfilment.SHIPMENT_DELIVERY_SQL),
    "kpi_otif": (jobs.kpi_otif_job, fulfilment.OTIF_SQL),
    "kpi_fill_rate": (jobs.kpi_fill_rate_job, fulfilment.FILL_RATE_SQL),
    "kpi_backorder_aging": (jobs.kpi_backorder_aging_job, fulfilment.BACKORDER_AGING_SQL),
    "carrier_performance": (jobs.carrier_performance_job, logistics.CARRIER_PERFORMANCE_SQL),
    "lane_performance": (jobs.lane_performance_job, logistics.LANE_PERFORMANCE_SQL),
    "dq_orphan_events": (jobs.dq_orphan_events_job, quality.ORPHAN_EVENTS_SQL),
    "dq_orphan_shipment_lines": (jobs.dq_orphan_shipment_lines_job, quality.ORPHAN_SHIPMENT_LINES_SQL),
    "cleanse_quarantine_production_orders": (jobs.cleanse_quarantine_production_orders_job, silver.CLEANSED_PRODUCTION_ORDERS_SQL),
    "cleanse_quarantine_shipments": (jobs.cleanse_quarantine_shipments_job, silver.CLEANSED_SHIPMENTS_SQL),
    "silver_press_telemetry": (jobs.silver_press_telemetry_job, silver.MERGED_READINGS_SQL),
    "silver_shipment_events": (jobs.silver_shipment_events_job, silver.MERGED_EVENTS_SQL),
    "purchase_order_trace": (jobs.purchase_order_trace_job, procurement.PURCHASE_ORDER_TRACE_SQL),
    "actual_lead_time": (jobs.actual_lead_time_job, procurement.ACTUAL_LEAD_TIME_SQL),
    "inventory_value_turnover": (jobs.inventory_value_turnover_job, stock.INVENTORY_VALUE_TURNOVER_SQL),
    "stock_allocation": (jobs.stock_allocation_job, stock.STOCK_ALLOCATION_SQL),
    "stock_reconciliation": (jobs.stock_reconciliation_job, stock.STOCK_RECONCILIATION_SQL),
    "press_scrap_impact": (jobs.press_scrap_impact_job, maintenance.PRESS_SCRAP_IMPACT_SQL),
    "gold_restatements": (jobs.gold_restatements_job, inventory.HEALTH_RESTATEMENTS_SQL),
    "gold_kpi_refresh": (jobs.gold_kpi_refresh_job, gold.KPI_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    result = job(spark, folder)
    con = duck(folder)
    expected = con.execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
