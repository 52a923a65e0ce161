"""What each feed looks like: columns, keys, partition column and lake folder.

Extract feeds arrive as header CSV, so every extract column is text until a
silver job types it.  The bronze folder of a feed is ``<system>/<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str
    system: str
    text_columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    landing_system: str | None = None
    extra: tuple[T.StructField, ...] = field(default=())

    @property
    def text_schema(self) -> T.StructType:
        """All extract columns as text, as a header CSV gives them."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.text_columns])

    @property
    def bronze_schema(self) -> T.StructType:
        """The text columns plus the ingest day taken from the bronze folder."""
        return T.StructType(list(self.text_schema.fields) + [T.StructField("ingest_date", T.DateType())])

    def bronze_path(self, bronze_root: str) -> str:
        return f"{bronze_root.rstrip('/')}/{self.system}/{self.name}"

    def landing_path(self, landing_root: str) -> str:
        return f"{landing_root.rstrip('/')}/{self.landing_system or self.system}/{self.name}"


INVENTORY = Feed(
    name="inventory_snapshot",
    system="erp",
    text_columns=("snapshot_date", "plant_id", "sku", "on_hand_qty", "safety_stock_qty"),
    key=("snapshot_date", "plant_id", "sku"),
    partition_by="snapshot_date",
)

# Purchase orders land under oracle_cloud and are kept in bronze under oracle.
PURCHASE_ORDERS = Feed(
    name="purchase_orders",
    system="oracle",
    landing_system="oracle_cloud",
    text_columns=(
        "cloud_po_id",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "sku",
        "order_qty",
        "order_date",
        "expected_delivery_date",
        "unit_cost_usd",
        "status",
    ),
    key=("cloud_po_id",),
    partition_by="order_date",
)

PRODUCTION_ORDERS = Feed(
    name="production_orders",
    system="erp",
    text_columns=(
        "prod_order_id",
        "plant_id",
        "sku",
        "planned_qty",
        "actual_qty",
        "start_ts",
        "end_ts",
        "scrap_qty",
    ),
    key=("prod_order_id",),
    partition_by="start_date",
)

SHIPMENTS = Feed(
    name="shipments",
    system="logistics",
    text_columns=(
        "shipment_id",
        "plant_id",
        "carrier",
        "sku",
        "shipped_qty",
        "ship_ts",
        "eta_ts",
        "status",
        "destination_dc",
        "line_id",
    ),
    key=("shipment_id",),
    partition_by="ship_date",
)

SHIPMENT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

PRESS_TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("press_id", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("vibration_mm_s", T.DoubleType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

GOLD_INVENTORY_HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("total_on_hand_qty", T.LongType()),
        T.StructField("skus_below_safety", T.LongType()),
        T.StructField("sku_count", T.LongType()),
        T.StructField("pct_skus_below_safety", T.DoubleType()),
    ]
)

SILVER_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("on_hand_qty", T.IntegerType()),
        T.StructField("safety_stock_qty", T.IntegerType()),
        T.StructField("is_below_safety", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

SILVER_PURCHASE_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("cloud_po_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("supplier_country", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("order_qty", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("expected_delivery_date", T.DateType()),
        T.StructField("unit_cost_usd", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
