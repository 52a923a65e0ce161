"""Layered loads: landing to bronze, bronze to silver and gold, incremental upserts.

Every load is safe to rerun: whole-table rebuilds replace the table, daily
copies replace only their day, and upserts merge idempotently.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplylake.operators.inventory import kpi_inventory_health
from supplylake.operators.silver import (
    dedupe_latest_inventory,
    dedupe_latest_purchase_orders,
    silver_inventory,
    silver_purchase_orders,
)
from supplylake.sources.feeds import (
    GOLD_INVENTORY_HEALTH_SCHEMA,
    INVENTORY,
    PURCHASE_ORDERS,
    SILVER_INVENTORY_SCHEMA,
    SILVER_PURCHASE_ORDER_SCHEMA,
)
from supplylake.sources.lake import (
    bronze_glob_scan,
    gold_serving_view,
    incremental_partition_load,
    load_landed_lines,
    partitioned_parquet_overwrite,
    quarantined_lines,
    read_partitioned,
)

GOLD_VIEW = "gold_inventory_health"


def write_silver_inventory(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write typed inventory rows partitioned by snapshot date, replacing the table."""
    partitioned_parquet_overwrite(rows, path, "snapshot_date")
    return read_partitioned(spark, path, SILVER_INVENTORY_SCHEMA)


def write_silver_purchase_orders(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write typed purchase orders partitioned by order date, replacing the table."""
    partitioned_parquet_overwrite(rows, path, "order_date")
    return read_partitioned(spark, path, SILVER_PURCHASE_ORDER_SCHEMA)


def medallion_refresh(
    spark: SparkSession,
    inventory_bronze: DataFrame,
    purchase_order_bronze: DataFrame,
    lake_root: str,
    view_name: str = GOLD_VIEW,
    dedupe: bool = True,
    watch: Callable[[str, DataFrame], DataFrame] = lambda target, rows: rows,
) -> DataFrame:
    """Rebuild both silver tables and the gold inventory-health mart in one job.

    Silver keeps the newest copy of each key (``dedupe=False`` keeps every
    copy, which double-counts stock restated on several days).  Gold is
    computed from the silver table as written, not from the bronze plan, so
    the CSV or Parquet bronze is parsed once and silver and gold always
    agree.  The gold view is published last.  ``watch`` gets each write's
    target and the rows it takes from its source, and returns these rows.
    Returns the view.
    """
    inventory = silver_inventory(watch("silver/inventory_snapshot", inventory_bronze))
    orders = silver_purchase_orders(watch("silver/purchase_orders", purchase_order_bronze))
    if dedupe:
        inventory = dedupe_latest_inventory(inventory)
        orders = dedupe_latest_purchase_orders(orders)
    silver_inv = write_silver_inventory(spark, inventory, f"{lake_root}/silver/inventory_snapshot")
    write_silver_purchase_orders(spark, orders, f"{lake_root}/silver/purchase_orders")
    gold_path = f"{lake_root}/gold/kpi_inventory_health"
    partitioned_parquet_overwrite(kpi_inventory_health(watch("gold/kpi_inventory_health", silver_inv)), gold_path, "snapshot_date")
    return gold_serving_view(spark, gold_path, view_name, GOLD_INVENTORY_HEALTH_SCHEMA)


def _rows_seen(seen: Observation) -> int:
    try:
        return seen.get["rows"]
    except Py4JJavaError:  # Spark drops a source without rows from the plan, and its count with it
        return 0


LINEAGE = "source string, target string, ingest_date date, rows_read long, rows_written long, rows_rejected long"


def landing_to_gold(spark: SparkSession, landing_root: str, lake_root: str) -> DataFrame:
    """Load all landed files into bronze, rebuild silver and gold from it, and return the lineage of this run.

    One row per write: what it read, with the number of rows it took, and the
    number that its target holds afterwards.  Bronze has a write per landed file,
    with its malformed lines as rejected rows.  Reads are counted while the
    data are loaded and targets as they are stored, so lost or doubled rows
    show.  Silver reads all of bronze, so bronze is counted day by day only if
    silver found more or fewer rows than were loaded.  (If an executor is lost,
    silver and gold may count some reads twice.)
    The table lies under ``lineage`` in the lake; a new run replaces it.
    """
    quarantine = f"{lake_root}/quarantine"
    read = {feed: load_landed_lines(spark, landing_root, f"{lake_root}/bronze", quarantine, feed) for feed in (INVENTORY, PURCHASE_ORDERS)}

    seen: dict[str, Observation] = {}

    def watch(target: str, rows: DataFrame) -> DataFrame:
        seen[target] = Observation()
        return rows.observe(seen[target], F.count("*").alias("rows"))

    bronze = [bronze_glob_scan(spark, f"{lake_root}/bronze", feed) for feed in (INVENTORY, PURCHASE_ORDERS)]
    medallion_refresh(spark, *bronze, lake_root, watch=watch)

    lineage = []
    count = lambda rows: {r.ingest_date: r["count"] for r in rows.groupBy("ingest_date").count().collect()}
    for (feed, lines), stored in zip(read.items(), bronze):
        rejected = count(quarantined_lines(spark, quarantine, feed))
        written = {day: n - rejected.get(day, 0) for day, n in lines.items()}
        if sum(written.values()) != _rows_seen(seen[f"silver/{feed.name}"]):  # silver found lost or doubled rows
            written = count(stored)
        names = feed.landing_path("landing"), feed.bronze_path("bronze")
        lineage += [(*names, day, n, written.get(day, 0), rejected.get(day, 0)) for day, n in lines.items()]
    sources = {"gold/kpi_inventory_health": "silver/inventory_snapshot"} | {
        f"silver/{feed.name}": feed.bronze_path("bronze") for feed in (INVENTORY, PURCHASE_ORDERS)
    }
    for target, source in sources.items():
        stored = spark.read.parquet(f"{lake_root}/{target}").count()
        lineage.append((source, target, None, _rows_seen(seen[target]), stored, 0))
    spark.createDataFrame(lineage, LINEAGE).coalesce(1).write.mode("overwrite").parquet(f"{lake_root}/lineage")
    return spark.read.schema(LINEAGE).parquet(f"{lake_root}/lineage")


def merge_inventory(rows: DataFrame) -> DataFrame:
    """Newest copy per inventory key; rows with a NULL key part kept once per distinct row."""
    return dedupe_latest_inventory(rows, keep_repeats=False)


def upsert_inventory_days(
    spark: SparkSession,
    silver_rows: DataFrame,
    path: str,
    ingest_dates,
) -> DataFrame:
    """Load typed inventory one ingest day at a time, in the given order.

    Each day's batch rewrites only the snapshot-date partitions it touches;
    replaying a day changes nothing.  Returns the final table.
    """
    for day in ingest_dates:
        batch = silver_rows.where(F.col("ingest_date") == F.lit(day))
        incremental_partition_load(spark, batch, path, merge_inventory, "snapshot_date", SILVER_INVENTORY_SCHEMA)
    return read_partitioned(spark, path, SILVER_INVENTORY_SCHEMA)


def merge_observations(
    spark: SparkSession, batch: DataFrame, folder: str, key: str, rebuild, buckets: int = 64
) -> None:
    """Apply a batch of observations to the observation log and the history under ``folder``.

    The batch is appended to the log.  Only keys it touches are rebuilt, from
    their full log, and only the history buckets that hold them are rewritten.
    ``rebuild`` maps observations to history and must not mind repeats, so a
    replayed batch changes nothing.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    batch = batch.select("*", bucket)
    batch.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{folder}/log")
    touched = batch.select(key, "bucket").distinct()
    log = read_partitioned(spark, f"{folder}/log", batch.schema).join(touched, [key, "bucket"], "left_semi")
    rebuilt = rebuild(log.drop("bucket")).select("*", bucket)

    def replace_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, [key, "bucket"], "left_anti").select(*rebuilt.columns).unionByName(rebuilt)

    incremental_partition_load(spark, rebuilt, f"{folder}/history", replace_touched, "bucket", rebuilt.schema)
