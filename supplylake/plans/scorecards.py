"""Scorecards that put several marts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.operators.history import SUPPLIER_HISTORY_SQL
from supplylake.operators.inventory import GOLD_INVENTORY_HEALTH_SQL
from supplylake.operators.procurement import LEAD_TIME_SQL, SUPPLIER_SPEND_SQL
from supplylake.operators.production import PRODUCTION_YIELD_SQL, TELEMETRY_DAILY_SQL


def supplier_scorecard(spend: DataFrame, lead_time: DataFrame, history: DataFrame) -> DataFrame:
    """Per supplier with orders: current name and country, spend and lead-time measures."""
    current = history.where("is_current").select("supplier_id", "supplier_name", "supplier_country")
    lead = lead_time.select("supplier_id", "median_days", "p90_days")
    return (
        spend.join(current, "supplier_id", "left")
        .join(lead, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "supplier_country",
            "orders",
            "cancel_rate",
            "spend",
            "median_days",
            "p90_days",
        )
    )


def plant_daily_scorecard(gold: DataFrame, production: DataFrame, telemetry_daily: DataFrame) -> DataFrame:
    """Per plant and day present in any source: stock health, attainment and press anomalies.

    The sources are stacked, each with its own measure, and one aggregation
    brings them together; a source without the pair gives NULL.
    """
    stacked = (
        gold.select("plant_id", F.col("snapshot_date").alias("day"), "pct_skus_below_safety")
        .unionByName(production.select("plant_id", "day", "attainment"), allowMissingColumns=True)
        .unionByName(telemetry_daily.select("plant_id", "day", "anomalies"), allowMissingColumns=True)
    )
    return stacked.groupBy("plant_id", "day").agg(
        F.max("pct_skus_below_safety").alias("pct_skus_below_safety"),
        F.max("attainment").alias("attainment"),
        F.sum("anomalies").cast("bigint").alias("anomalies"),
    )


# Reference SQL (DuckDB, raw tables as views) for the scorecards.

SUPPLIER_SCORECARD_SQL = f"""
SELECT s.supplier_id, h.supplier_name, h.supplier_country, s.orders, s.cancel_rate, s.spend,
       l.median_days, l.p90_days
FROM ({SUPPLIER_SPEND_SQL}) AS s
LEFT JOIN ({SUPPLIER_HISTORY_SQL}) AS h ON h.supplier_id = s.supplier_id AND h.is_current
LEFT JOIN ({LEAD_TIME_SQL}) AS l ON l.supplier_id = s.supplier_id
"""

PLANT_DAILY_SCORECARD_SQL = f"""
WITH health AS (
    SELECT plant_id, snapshot_date AS day, pct_skus_below_safety FROM ({GOLD_INVENTORY_HEALTH_SQL}) AS gold
), made AS (
    SELECT plant_id, day, attainment FROM ({PRODUCTION_YIELD_SQL}) AS yield
), presses AS (
    SELECT plant_id, day, CAST(sum(anomalies) AS BIGINT) AS anomalies
    FROM ({TELEMETRY_DAILY_SQL}) AS daily GROUP BY 1, 2
), keys AS (
    SELECT plant_id, day FROM health UNION SELECT plant_id, day FROM made UNION SELECT plant_id, day FROM presses
)
SELECT k.plant_id, k.day, h.pct_skus_below_safety, m.attainment, p.anomalies
FROM keys AS k
LEFT JOIN health AS h ON h.plant_id IS NOT DISTINCT FROM k.plant_id AND h.day IS NOT DISTINCT FROM k.day
LEFT JOIN made AS m ON m.plant_id IS NOT DISTINCT FROM k.plant_id AND m.day IS NOT DISTINCT FROM k.day
LEFT JOIN presses AS p ON p.plant_id IS NOT DISTINCT FROM k.plant_id AND p.day IS NOT DISTINCT FROM k.day
"""
