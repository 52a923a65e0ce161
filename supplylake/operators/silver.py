"""Silver layer: typing, cleansing, quarantine, deduplication and conforming.

Every function maps DataFrames to DataFrames with built-in column
expressions, so the whole layer runs in whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import (
    clean_code,
    clean_code_sql,
    clean_text,
    clean_text_sql,
    date_sql,
    date_text_is_bad,
    decimal_sql,
    int_sql,
    int_text_is_bad,
    parse_date,
    parse_decimal,
    parse_int,
    parse_long,
    parse_utc_timestamp,
    utc_sql,
    utc_timestamp_sql,
)

INVENTORY_KEY = ("snapshot_date", "plant_id", "sku")
PURCHASE_ORDER_STATUSES = ("OPEN", "CLOSED", "CANCELLED")
SHIPMENT_STATUSES = ("CREATED", "IN_TRANSIT", "DELIVERED", "DELAYED")
PRODUCTION_ORDER_REASONS = ("missing_key", "bad_int", "negative_qty", "bad_timestamp", "time_order")
SHIPMENT_REASONS = (*PRODUCTION_ORDER_REASONS, "bad_status")


def below_safety_flag(inventory: DataFrame) -> DataFrame:
    """Add ``is_below_safety``: 1 when on hand < safety stock, 0 when not, NULL if unknown."""
    return inventory.withColumn(
        "is_below_safety", (F.col("on_hand_qty") < F.col("safety_stock_qty")).cast("int")
    )


def silver_inventory(raw: DataFrame) -> DataFrame:
    """Type bronze inventory text and flag stock below safety stock.

    One row per bronze row.  Keys pass through unchanged; quantities and the
    snapshot date follow the lenient typing rules (bad text is NULL).
    """
    typed = raw.select(
        parse_date("snapshot_date").alias("snapshot_date"),
        F.col("plant_id"),
        F.col("sku"),
        parse_int("on_hand_qty").alias("on_hand_qty"),
        parse_int("safety_stock_qty").alias("safety_stock_qty"),
        F.col("ingest_date").cast("date").alias("ingest_date"),
    )
    return below_safety_flag(typed).select(
        "snapshot_date", "plant_id", "sku", "on_hand_qty", "safety_stock_qty", "is_below_safety", "ingest_date"
    )


def silver_purchase_orders(raw: DataFrame, *extra: str) -> DataFrame:
    """Type bronze purchase orders: two dates, quantity and unit cost.

    Cancelled orders and every extract copy are kept; other text passes
    through, and so do ``extra`` columns, such as the file a row came from.
    """
    return raw.select(
        "cloud_po_id",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "sku",
        parse_int("order_qty").alias("order_qty"),
        parse_date("order_date").alias("order_date"),
        parse_date("expected_delivery_date").alias("expected_delivery_date"),
        parse_decimal("unit_cost_usd").alias("unit_cost_usd"),
        "status",
        F.col("ingest_date").cast("date").alias("ingest_date"),
        *extra,
    )


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_repeats: bool = True) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (descending, NULLs last).

    Columns not named in ``keys`` or ``order`` break remaining ties in table
    order, so identical rows collapse to one and the result is deterministic.
    Rows with a NULL key part are all kept unchanged, or once per distinct row
    without ``keep_repeats``.  The ``row_number() = 1``
    filter lets Spark cut each key to one row per task before the shuffle,
    so a hot key does not pile up in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordering = [F.col(c).desc_nulls_last() for c in [*order, *rest]]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # A row with a NULL key part gets a unique salt (or itself as one), so it is a group
    # of its own and always kept; the input is read once and such rows spread evenly.
    salted = df.withColumn("_salt", F.when(~has_key, F.monotonically_increasing_id() if keep_repeats else F.struct(*df.columns)))
    w = Window.partitionBy(*keys, "_salt").orderBy(*ordering)
    return (
        salted.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_salt")
    )


def dedupe_latest_inventory(inventory: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Newest copy per (snapshot_date, plant_id, sku); ties by greatest quantities."""
    return dedupe_latest(inventory, INVENTORY_KEY, ["ingest_date", "on_hand_qty", "safety_stock_qty"], keep_repeats)


def dedupe_latest_purchase_orders(orders: DataFrame) -> DataFrame:
    """Latest extract copy per ``cloud_po_id``; ties by status, then other columns."""
    return dedupe_latest(orders, ["cloud_po_id"], ["ingest_date", "status"])


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Sorted, distinct reasons whose condition holds (NULL conditions do not)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def cleanse_inventory(raw: DataFrame) -> DataFrame:
    """Trim text, blank to NULL, upper-case codes, type, and list reject reasons."""
    text = raw.select(
        clean_text("snapshot_date").alias("snapshot_date"),
        clean_code("plant_id").alias("plant_id"),
        clean_code("sku").alias("sku"),
        clean_text("on_hand_qty").alias("on_hand_qty"),
        clean_text("safety_stock_qty").alias("safety_stock_qty"),
        F.col("ingest_date").cast("date").alias("ingest_date"),
    )
    typed = text.select(
        parse_date("snapshot_date").alias("snapshot_date"),
        "plant_id",
        "sku",
        parse_int("on_hand_qty").alias("on_hand_qty"),
        parse_int("safety_stock_qty").alias("safety_stock_qty"),
        "ingest_date",
        date_text_is_bad("snapshot_date").alias("_bad_date"),
        (int_text_is_bad("on_hand_qty") | int_text_is_bad("safety_stock_qty")).alias("_bad_int"),
    )
    reasons = _reasons(
        (F.col("snapshot_date").isNull() | F.col("plant_id").isNull() | F.col("sku").isNull(), "missing_key"),
        (F.col("_bad_date"), "bad_date"),
        (F.col("_bad_int"), "bad_int"),
        ((F.col("on_hand_qty") < 0) | (F.col("safety_stock_qty") < 0), "negative_qty"),
    )
    return typed.withColumn("reject_reasons", reasons).drop("_bad_date", "_bad_int")


def cleanse_purchase_orders(raw: DataFrame) -> DataFrame:
    """Cleanse and type purchase orders and list the key, type and value rules they break."""
    text = raw.select(
        clean_text("cloud_po_id").alias("cloud_po_id"),
        clean_code("supplier_id").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_code("supplier_country").alias("supplier_country"),
        clean_code("sku").alias("sku"),
        clean_text("order_qty").alias("order_qty"),
        clean_text("order_date").alias("order_date"),
        clean_text("expected_delivery_date").alias("expected_delivery_date"),
        clean_text("unit_cost_usd").alias("unit_cost_usd"),
        clean_code("status").alias("status"),
        F.col("ingest_date").cast("date").alias("ingest_date"),
    )
    typed = text.select(
        "cloud_po_id",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "sku",
        parse_int("order_qty").alias("order_qty"),
        parse_date("order_date").alias("order_date"),
        parse_date("expected_delivery_date").alias("expected_delivery_date"),
        parse_decimal("unit_cost_usd").alias("unit_cost_usd"),
        "status",
        "ingest_date",
        (date_text_is_bad("order_date") | date_text_is_bad("expected_delivery_date")).alias("_bad_date"),
        int_text_is_bad("order_qty").alias("_bad_int"),
        (F.col("unit_cost_usd").isNotNull() & parse_decimal("unit_cost_usd").isNull()).alias("_bad_number"),
    )
    reasons = _reasons(
        (F.col("cloud_po_id").isNull(), "missing_key"),
        (F.col("_bad_date"), "bad_date"),
        (F.col("_bad_int"), "bad_int"),
        (F.col("_bad_number"), "bad_number"),
        (F.coalesce(~F.col("status").isin(*PURCHASE_ORDER_STATUSES), F.lit(True)), "bad_status"),
        (F.col("expected_delivery_date") < F.col("order_date"), "date_order"),
    )
    return typed.withColumn("reject_reasons", reasons).drop("_bad_date", "_bad_int", "_bad_number")


def split_quarantine(cleansed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (no reasons) and quarantined rows; together they are the input."""
    is_clean = F.size("reject_reasons") == 0
    return cleansed.where(is_clean), cleansed.where(~is_clean)


def _production_order_columns() -> list[Column]:
    return [
        clean_code("prod_order_id").alias("prod_order_id"),
        clean_code("plant_id").alias("plant_id"),
        clean_code("sku").alias("sku"),
        parse_int(clean_text("planned_qty")).alias("planned_qty"),
        parse_int(clean_text("actual_qty")).alias("actual_qty"),
        parse_utc_timestamp(clean_text("start_ts")).alias("start_ts"),
        parse_utc_timestamp(clean_text("end_ts")).alias("end_ts"),
        parse_int(clean_text("scrap_qty")).alias("scrap_qty"),
    ]


def conform_production_orders(raw: DataFrame) -> DataFrame:
    """Production-order extract to silver: cleansed codes, ints and UTC timestamps."""
    return raw.select(*_production_order_columns())


def _shipment_columns() -> list[Column]:
    return [
        clean_code("shipment_id").alias("shipment_id"),
        clean_code("plant_id").alias("plant_id"),
        clean_text("carrier").alias("carrier"),
        clean_code("sku").alias("sku"),
        parse_int(clean_text("shipped_qty")).alias("shipped_qty"),
        parse_utc_timestamp(clean_text("ship_ts")).alias("ship_ts"),
        parse_utc_timestamp(clean_text("eta_ts")).alias("eta_ts"),
        clean_code("status").alias("status"),
        clean_code("destination_dc").alias("destination_dc"),
        parse_long(clean_text("line_id")).alias("line_id"),
    ]


def conform_shipments(raw: DataFrame) -> DataFrame:
    """Shipment extract to silver: cleansed codes, ints, UTC timestamps and line id."""
    return raw.select(*_shipment_columns())


def _unparsed(columns: Sequence[str], parse) -> Column:
    """Whether any of the text ``columns`` holds text that ``parse`` turns into NULL."""
    bad = [clean_text(c).isNotNull() & parse(clean_text(c)).isNull() for c in columns]
    return reduce(Column.__or__, bad)


def cleanse_production_orders(raw: DataFrame) -> DataFrame:
    """Conformed production orders with the key, type and value rules each row breaks.

    Missing quantities and times break no rule: an order that still runs has
    no actual quantity.
    """
    quantities = ("planned_qty", "actual_qty", "scrap_qty")
    typed = raw.select(
        *_production_order_columns(),
        _unparsed(quantities, parse_int).alias("_bad_int"),
        _unparsed(("start_ts", "end_ts"), parse_utc_timestamp).alias("_bad_timestamp"),
    )
    reasons = _reasons(
        (F.col("prod_order_id").isNull() | F.col("plant_id").isNull() | F.col("sku").isNull(), "missing_key"),
        (F.col("_bad_int"), "bad_int"),
        (F.least(*quantities) < 0, "negative_qty"),
        (F.col("_bad_timestamp"), "bad_timestamp"),
        (F.col("end_ts") < F.col("start_ts"), "time_order"),
    )
    return typed.withColumn("reject_reasons", reasons).drop("_bad_int", "_bad_timestamp")


def cleanse_shipments(raw: DataFrame) -> DataFrame:
    """Conformed shipments with the key, type and value rules each row breaks."""
    typed = raw.select(
        *_shipment_columns(),
        (_unparsed(("shipped_qty",), parse_int) | _unparsed(("line_id",), parse_long)).alias("_bad_int"),
        _unparsed(("ship_ts", "eta_ts"), parse_utc_timestamp).alias("_bad_timestamp"),
    )
    reasons = _reasons(
        (F.col("shipment_id").isNull() | F.col("plant_id").isNull() | F.col("sku").isNull(), "missing_key"),
        (F.col("_bad_int"), "bad_int"),
        (F.col("shipped_qty") < 0, "negative_qty"),
        (F.col("_bad_timestamp"), "bad_timestamp"),
        (F.coalesce(~F.col("status").isin(*SHIPMENT_STATUSES), F.lit(True)), "bad_status"),
        (F.col("eta_ts") < F.col("ship_ts"), "time_order"),
    )
    return typed.withColumn("reject_reasons", reasons).drop("_bad_int", "_bad_timestamp")


def merge_reading_copies(telemetry: DataFrame) -> DataFrame:
    """One row per press and time from all copies of a sensor reading.

    A copy may lack a value that another has, so each value is the greatest
    that any copy has.  ``received_ts`` is the first arrival and ``copies`` the
    number of raw rows; no reading is dropped.
    """
    return telemetry.groupBy(clean_code("press_id").alias("press_id"), "ts").agg(
        F.max(clean_code("plant_id")).alias("plant_id"),
        F.max("temperature_c").alias("temperature_c"),
        F.max("vibration_mm_s").alias("vibration_mm_s"),
        F.min("received_ts").alias("received_ts"),
        F.count(F.lit(1)).alias("copies"),
    )


def merge_event_copies(events: DataFrame) -> DataFrame:
    """One row per shipment event from all its copies, however far apart they arrived.

    Copies agree in id, shipment, time and status; an id reused for another
    event stays apart.  The position comes from one copy that has both
    coordinates, so latitude and longitude always belong together.
    """
    position = F.max(F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")))
    keys = [clean_code(c).alias(c) for c in ("event_id", "shipment_id")]
    merged = events.groupBy(*keys, "event_ts", clean_code("status").alias("status")).agg(
        position.alias("position"),
        F.min("received_ts").alias("received_ts"),
        F.count(F.lit(1)).alias("copies"),
    )
    return merged.select(
        "event_id", "shipment_id", "event_ts", "status", "position.lat", "position.lon", "received_ts", "copies"
    )


def conform_products(raw: DataFrame) -> DataFrame:
    """Product master to silver: one row per SKU, codes upper-cased."""
    return raw.select(
        clean_code("sku").alias("sku"),
        clean_text("product_name").alias("product_name"),
        clean_code("category").alias("category"),
    ).distinct()


def conform_plants(raw: DataFrame) -> DataFrame:
    """Plant master to silver: trimmed text, plant id and region upper-cased."""
    return raw.select(
        clean_code("plant_id").alias("plant_id"),
        clean_text("plant_name").alias("plant_name"),
        clean_code("region").alias("region"),
        clean_text("timezone").alias("timezone"),
    )


def conform_dimensions(
    fact: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    ts: str | None = None,
    local_date: str = "local_date",
) -> DataFrame:
    """Attach plant and product attributes, and the plant-local date of ``ts``.

    Every fact row is kept (left joins on unique dimension keys).  The
    dimensions are joined as plain equi-joins: Spark broadcasts them when
    their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join when they grow past it.
    """
    out = fact.join(plants, "plant_id", "left").join(products, "sku", "left")
    if ts is not None:
        out = out.withColumn(
            local_date,
            F.when(
                F.col(ts).isNotNull() & F.col("timezone").isNotNull(),
                F.to_date(F.from_utc_timestamp(F.col(ts), F.col("timezone"))),
            ),
        )
    return out


# Reference SQL (DuckDB, raw tables as views) stating what the silver jobs return.

SILVER_INVENTORY_SQL = f"""
SELECT snapshot_date, plant_id, sku, on_hand_qty, safety_stock_qty,
       CAST(on_hand_qty < safety_stock_qty AS INTEGER) AS is_below_safety, ingest_date
FROM (
    SELECT {date_sql('snapshot_date')} AS snapshot_date, plant_id, sku,
           {int_sql('on_hand_qty')} AS on_hand_qty,
           {int_sql('safety_stock_qty')} AS safety_stock_qty,
           CAST(ingest_date AS DATE) AS ingest_date
    FROM inventory_snapshot
) AS typed
"""

BELOW_SAFETY_FLAG_SQL = f"""
SELECT snapshot_date, plant_id, sku, on_hand_qty, safety_stock_qty, is_below_safety
FROM ({SILVER_INVENTORY_SQL}) AS silver
"""

SILVER_PURCHASE_ORDERS_SQL = f"""
SELECT cloud_po_id, supplier_id, supplier_name, supplier_country, sku,
       {int_sql('order_qty')} AS order_qty,
       {date_sql('order_date')} AS order_date,
       {date_sql('expected_delivery_date')} AS expected_delivery_date,
       {decimal_sql('unit_cost_usd')} AS unit_cost_usd,
       status, CAST(ingest_date AS DATE) AS ingest_date
FROM purchase_orders
"""

LATEST_PURCHASE_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cloud_po_id
        ORDER BY ingest_date DESC NULLS LAST, status DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 supplier_name DESC NULLS LAST, supplier_country DESC NULLS LAST, sku DESC NULLS LAST,
                 order_qty DESC NULLS LAST, order_date DESC NULLS LAST,
                 expected_delivery_date DESC NULLS LAST, unit_cost_usd DESC NULLS LAST) AS rn
    FROM ({SILVER_PURCHASE_ORDERS_SQL}) AS silver
) AS ranked
WHERE rn = 1
"""

CONFORMED_PRODUCTION_ORDERS_SQL = f"""
SELECT {clean_code_sql('prod_order_id')} AS prod_order_id, {clean_code_sql('plant_id')} AS plant_id,
       {clean_code_sql('sku')} AS sku, {int_sql('planned_qty')} AS planned_qty,
       {int_sql('actual_qty')} AS actual_qty, {utc_timestamp_sql('start_ts')} AS start_ts,
       {utc_timestamp_sql('end_ts')} AS end_ts, {int_sql('scrap_qty')} AS scrap_qty
FROM production_orders
"""

CONFORMED_SHIPMENTS_SQL = f"""
SELECT {clean_code_sql('shipment_id')} AS shipment_id, {clean_code_sql('plant_id')} AS plant_id,
       {clean_text_sql('carrier')} AS carrier, {clean_code_sql('sku')} AS sku,
       {int_sql('shipped_qty')} AS shipped_qty, {utc_timestamp_sql('ship_ts')} AS ship_ts,
       {utc_timestamp_sql('eta_ts')} AS eta_ts, {clean_code_sql('status')} AS status,
       {clean_code_sql('destination_dc')} AS destination_dc, {int_sql('line_id', 'BIGINT')} AS line_id
FROM shipments
"""

CONFORMED_PRODUCTS_SQL = f"""
SELECT DISTINCT {clean_code_sql('sku')} AS sku, {clean_text_sql('product_name')} AS product_name,
       {clean_code_sql('category')} AS category
FROM products
"""

CONFORMED_PLANTS_SQL = f"""
SELECT {clean_code_sql('plant_id')} AS plant_id, {clean_text_sql('plant_name')} AS plant_name,
       {clean_code_sql('region')} AS region, {clean_text_sql('timezone')} AS timezone
FROM plants
"""

def _latest_inventory_sql(null_keys: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, plant_id, sku
        ORDER BY ingest_date DESC NULLS LAST, on_hand_qty DESC NULLS LAST,
                 safety_stock_qty DESC NULLS LAST, is_below_safety DESC NULLS LAST) AS rn
    FROM ({SILVER_INVENTORY_SQL}) AS silver
    WHERE snapshot_date IS NOT NULL AND plant_id IS NOT NULL AND sku IS NOT NULL
) AS ranked
WHERE rn = 1
UNION ALL
SELECT {null_keys} * FROM ({SILVER_INVENTORY_SQL}) AS silver
WHERE snapshot_date IS NULL OR plant_id IS NULL OR sku IS NULL
"""


# Rows with a NULL key part pass through unchanged.
LATEST_INVENTORY_SQL = _latest_inventory_sql("")

# The daily upserts end with the newest copy per key; rows with a NULL key
# part are kept once per distinct row.
UPSERTED_INVENTORY_SQL = _latest_inventory_sql("DISTINCT")

PURCHASE_ORDER_EXPORT_SQL = f"SELECT * EXCLUDE (ingest_date) FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest"

CLEANSED_INVENTORY_SQL = f"""
SELECT snapshot_date, plant_id, sku, on_hand_qty, safety_stock_qty, ingest_date,
       list_sort(list_distinct([
           CASE WHEN snapshot_date IS NULL OR plant_id IS NULL OR sku IS NULL THEN 'missing_key' END,
           CASE WHEN date_text IS NOT NULL AND snapshot_date IS NULL THEN 'bad_date' END,
           CASE WHEN (on_hand_text IS NOT NULL AND on_hand_qty IS NULL)
                  OR (safety_text IS NOT NULL AND safety_stock_qty IS NULL) THEN 'bad_int' END,
           CASE WHEN on_hand_qty < 0 OR safety_stock_qty < 0 THEN 'negative_qty' END
       ])) AS reject_reasons
FROM (
    SELECT {date_sql('date_text')} AS snapshot_date, plant_id, sku,
           {int_sql('on_hand_text')} AS on_hand_qty, {int_sql('safety_text')} AS safety_stock_qty,
           ingest_date, date_text, on_hand_text, safety_text
    FROM (
        SELECT {clean_text_sql('snapshot_date')} AS date_text, {clean_code_sql('plant_id')} AS plant_id,
               {clean_code_sql('sku')} AS sku, {clean_text_sql('on_hand_qty')} AS on_hand_text,
               {clean_text_sql('safety_stock_qty')} AS safety_text, CAST(ingest_date AS DATE) AS ingest_date
        FROM inventory_snapshot
    ) AS text
) AS typed
"""

CLEANSED_PURCHASE_ORDERS_SQL = f"""
SELECT cloud_po_id, supplier_id, supplier_name, supplier_country, sku, order_qty, order_date,
       expected_delivery_date, unit_cost_usd, status, ingest_date,
       list_sort(list_distinct([
           CASE WHEN cloud_po_id IS NULL THEN 'missing_key' END,
           CASE WHEN (order_date_text IS NOT NULL AND order_date IS NULL)
                  OR (expected_text IS NOT NULL AND expected_delivery_date IS NULL) THEN 'bad_date' END,
           CASE WHEN qty_text IS NOT NULL AND order_qty IS NULL THEN 'bad_int' END,
           CASE WHEN cost_text IS NOT NULL AND unit_cost_usd IS NULL THEN 'bad_number' END,
           CASE WHEN coalesce(status NOT IN ('OPEN', 'CLOSED', 'CANCELLED'), TRUE) THEN 'bad_status' END,
           CASE WHEN expected_delivery_date < order_date THEN 'date_order' END
       ])) AS reject_reasons
FROM (
    SELECT cloud_po_id, supplier_id, supplier_name, supplier_country, sku,
           {int_sql('qty_text')} AS order_qty, {date_sql('order_date_text')} AS order_date,
           {date_sql('expected_text')} AS expected_delivery_date, {decimal_sql('cost_text')} AS unit_cost_usd,
           status, ingest_date, qty_text, order_date_text, expected_text, cost_text
    FROM (
        SELECT {clean_text_sql('cloud_po_id')} AS cloud_po_id, {clean_code_sql('supplier_id')} AS supplier_id,
               {clean_text_sql('supplier_name')} AS supplier_name,
               {clean_code_sql('supplier_country')} AS supplier_country, {clean_code_sql('sku')} AS sku,
               {clean_text_sql('order_qty')} AS qty_text, {clean_text_sql('order_date')} AS order_date_text,
               {clean_text_sql('expected_delivery_date')} AS expected_text,
               {clean_text_sql('unit_cost_usd')} AS cost_text, {clean_code_sql('status')} AS status,
               CAST(ingest_date AS DATE) AS ingest_date
        FROM purchase_orders
    ) AS text
) AS typed
"""

SHIPMENT_DIMENSIONS_SQL = f"""
SELECT s.shipment_id, s.plant_id, s.sku, s.carrier, s.shipped_qty, s.ship_ts, s.line_id,
       p.plant_name, p.region, p.timezone, pr.product_name, pr.category,
       CASE WHEN s.ship_ts IS NOT NULL AND p.timezone IS NOT NULL
            THEN CAST(timezone(p.timezone, s.ship_ts AT TIME ZONE 'UTC') AS DATE) END AS ship_local_date
FROM ({CONFORMED_SHIPMENTS_SQL}) AS s
LEFT JOIN ({CONFORMED_PLANTS_SQL}) AS p ON p.plant_id = s.plant_id
LEFT JOIN ({CONFORMED_PRODUCTS_SQL}) AS pr ON pr.sku = s.sku
"""


def _unparsed_sql(columns: Sequence[str], parse) -> str:
    return " OR ".join(f"({clean_text_sql(c)} IS NOT NULL AND {parse(clean_text_sql(c))} IS NULL)" for c in columns)


CLEANSED_PRODUCTION_ORDERS_SQL = f"""
WITH typed AS (
    SELECT {clean_code_sql('prod_order_id')} AS prod_order_id, {clean_code_sql('plant_id')} AS plant_id,
           {clean_code_sql('sku')} AS sku, {int_sql('planned_qty')} AS planned_qty,
           {int_sql('actual_qty')} AS actual_qty, {utc_timestamp_sql('start_ts')} AS start_ts,
           {utc_timestamp_sql('end_ts')} AS end_ts, {int_sql('scrap_qty')} AS scrap_qty,
           {_unparsed_sql(('planned_qty', 'actual_qty', 'scrap_qty'), int_sql)} AS bad_int,
           {_unparsed_sql(('start_ts', 'end_ts'), utc_timestamp_sql)} AS bad_timestamp
    FROM production_orders
)
SELECT * EXCLUDE (bad_int, bad_timestamp),
       list_sort(list_filter([
           CASE WHEN prod_order_id IS NULL OR plant_id IS NULL OR sku IS NULL THEN 'missing_key' END,
           CASE WHEN bad_int THEN 'bad_int' END,
           CASE WHEN planned_qty < 0 OR actual_qty < 0 OR scrap_qty < 0 THEN 'negative_qty' END,
           CASE WHEN bad_timestamp THEN 'bad_timestamp' END,
           CASE WHEN end_ts < start_ts THEN 'time_order' END
       ], lambda reason: reason IS NOT NULL)) AS reject_reasons
FROM typed
"""

CLEANSED_SHIPMENTS_SQL = f"""
WITH typed AS (
    SELECT {clean_code_sql('shipment_id')} AS shipment_id, {clean_code_sql('plant_id')} AS plant_id,
           {clean_text_sql('carrier')} AS carrier, {clean_code_sql('sku')} AS sku,
           {int_sql('shipped_qty')} AS shipped_qty, {utc_timestamp_sql('ship_ts')} AS ship_ts,
           {utc_timestamp_sql('eta_ts')} AS eta_ts, {clean_code_sql('status')} AS status,
           {clean_code_sql('destination_dc')} AS destination_dc, {int_sql('line_id', 'BIGINT')} AS line_id,
           {_unparsed_sql(('shipped_qty',), int_sql)}
               OR {_unparsed_sql(('line_id',), lambda text: int_sql(text, 'BIGINT'))} AS bad_int,
           {_unparsed_sql(('ship_ts', 'eta_ts'), utc_timestamp_sql)} AS bad_timestamp
    FROM shipments
)
SELECT * EXCLUDE (bad_int, bad_timestamp),
       list_sort(list_filter([
           CASE WHEN shipment_id IS NULL OR plant_id IS NULL OR sku IS NULL THEN 'missing_key' END,
           CASE WHEN bad_int THEN 'bad_int' END,
           CASE WHEN shipped_qty < 0 THEN 'negative_qty' END,
           CASE WHEN bad_timestamp THEN 'bad_timestamp' END,
           CASE WHEN status IS NULL OR status NOT IN ('CREATED', 'IN_TRANSIT', 'DELIVERED', 'DELAYED')
                THEN 'bad_status' END,
           CASE WHEN eta_ts < ship_ts THEN 'time_order' END
       ], lambda reason: reason IS NOT NULL)) AS reject_reasons
FROM typed
"""

MERGED_READINGS_SQL = f"""
SELECT {clean_code_sql('press_id')} AS press_id, {utc_sql('ts')} AS ts, max({clean_code_sql('plant_id')}) AS plant_id,
       max(temperature_c) AS temperature_c, max(vibration_mm_s) AS vibration_mm_s,
       {utc_sql('min(received_ts)')} AS received_ts, count(*) AS copies
FROM press_telemetry
GROUP BY 1, 2
"""

MERGED_EVENTS_SQL = f"""
WITH cleansed AS (
    SELECT {clean_code_sql('event_id')} AS event_id, {clean_code_sql('shipment_id')} AS shipment_id,
           {utc_sql('event_ts')} AS event_ts, {clean_code_sql('status')} AS status, lat, lon, received_ts
    FROM shipment_events
), ranked AS (
    SELECT *, row_number() OVER (copies ORDER BY lat IS NULL OR lon IS NULL, lat DESC, lon DESC) AS place,
           {utc_sql('min(received_ts) OVER copies')} AS first_received, count(*) OVER copies AS copies
    FROM cleansed
    WINDOW copies AS (PARTITION BY event_id, shipment_id, event_ts, status)
)
SELECT event_id, shipment_id, event_ts, status, CASE WHEN lon IS NOT NULL THEN lat END AS lat,
       CASE WHEN lat IS NOT NULL THEN lon END AS lon, first_received AS received_ts, copies
FROM ranked
WHERE place = 1
"""
