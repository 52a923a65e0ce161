"""Production marts: press anomalies, daily sensor summaries and yield."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import safe_ratio, utc_sql
from supplylake.functions.running import count_within
from supplylake.operators.silver import CONFORMED_PRODUCTION_ORDERS_SQL

MAX_TEMP = 90.0
MAX_VIBRATION = 1.0
HLL_LG_K = 14


def unique_readings(telemetry: DataFrame) -> DataFrame:
    """One reading per (press_id, ts).

    Redelivered copies carry equal values, but a copy may have lost a value;
    each column takes the greatest non-NULL value of the copies, so the
    result does not depend on which copy arrives first.

    Few readings have copies, so a ``groupBy`` would hold nearly every row of
    an input file in memory before the shuffle and merge next to none.  Here
    copies only meet after the shuffle, in a sort that can spill.
    """
    copies = Window.partitionBy("ts", "press_id").orderBy("ts")  # all at one time, so the order is free
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    greatest = [F.max(name).over(every).alias(name) for name in ("plant_id", "temperature_c", "vibration_mm_s")]
    merged = telemetry.select("press_id", "ts", *greatest, F.row_number().over(copies).alias("copy"))
    return merged.where("copy = 1").drop("copy")


def anomaly_label(max_temp: float = MAX_TEMP, max_vibration: float = MAX_VIBRATION) -> Column:
    """'temperature', 'vibration' or 'both' for a reading above a limit (strict), else NULL."""
    hot = F.coalesce(F.col("temperature_c") > max_temp, F.lit(False))
    shaky = F.coalesce(F.col("vibration_mm_s") > max_vibration, F.lit(False))
    return F.when(hot & shaky, "both").when(hot, "temperature").when(shaky, "vibration")


def telemetry_anomalies(
    readings: DataFrame, max_temp: float = MAX_TEMP, max_vibration: float = MAX_VIBRATION
) -> DataFrame:
    """Readings strictly above a limit, labelled by which limit they break."""
    return (
        readings.withColumn("anomaly", anomaly_label(max_temp, max_vibration))
        .where(F.col("anomaly").isNotNull())
        .select("press_id", "plant_id", "ts", "temperature_c", "vibration_mm_s", "anomaly")
    )


def telemetry_daily(readings: DataFrame) -> DataFrame:
    """Per press and UTC day: readings, distinct hours, anomalies and sensor min, mean, max.

    Readings are first combined per clock hour, so distinct hours become a
    plain count in the second aggregation.  Means are sums over counts of
    the non-NULL values.
    """
    is_anomaly = anomaly_label().isNotNull()
    hourly = readings.groupBy("press_id", F.to_date("ts").alias("day"), F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max("plant_id").alias("plant_id"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_anomaly).alias("anomalies"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.sum("temperature_c").alias("sum_temp"),
        F.count("temperature_c").alias("n_temp"),
        F.min("vibration_mm_s").alias("min_vib"),
        F.max("vibration_mm_s").alias("max_vib"),
        F.sum("vibration_mm_s").alias("sum_vib"),
        F.count("vibration_mm_s").alias("n_vib"),
    )
    return hourly.groupBy("press_id", "day").agg(
        F.max("plant_id").alias("plant_id"),
        F.sum("readings").cast("bigint").alias("readings"),
        F.count(F.lit(1)).cast("bigint").alias("hours_covered"),
        F.sum("anomalies").cast("bigint").alias("anomalies"),
        F.min("min_temp").alias("min_temp"),
        (F.sum("sum_temp") / F.sum("n_temp")).alias("mean_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_vib").alias("min_vib"),
        (F.sum("sum_vib") / F.sum("n_vib")).alias("mean_vib"),
        F.max("max_vib").alias("max_vib"),
    )


def production_yield(orders: DataFrame) -> DataFrame:
    """Per plant and UTC day of start: attainment, scrap rate and minutes per planned unit.

    Each ratio is a ratio of sums over the orders that have its numerator.
    """
    rows = orders.distinct().where((F.col("planned_qty") > 0) & F.col("start_ts").isNotNull())
    planned = F.col("planned_qty")
    ran = F.col("end_ts") >= F.col("start_ts")
    run_micros = F.when(ran, F.unix_micros("end_ts") - F.unix_micros("start_ts"))
    sums = rows.groupBy("plant_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(planned).cast("bigint").alias("planned_units"),
        F.sum("actual_qty").alias("actual"),
        F.sum(F.when(F.col("actual_qty").isNotNull(), planned)).alias("planned_actual"),
        F.sum("scrap_qty").alias("scrap"),
        F.sum(F.when(F.col("scrap_qty").isNotNull(), planned)).alias("planned_scrap"),
        F.sum(run_micros).alias("run_micros"),
        F.sum(F.when(ran, planned)).alias("planned_run"),
    )
    return sums.select(
        "plant_id",
        "day",
        "orders",
        "planned_units",
        safe_ratio(F.col("actual"), F.col("planned_actual")).alias("attainment"),
        safe_ratio(F.col("scrap"), F.col("planned_scrap")).alias("scrap_rate"),
        safe_ratio(F.col("run_micros") / 6.0e7, F.col("planned_run")).alias("minutes_per_unit"),
    )


def production_anomaly_overlap(orders: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per production order: the plant's anomalous readings in [start_ts, end_ts), and scrap rate."""
    valid = orders.distinct().where("end_ts >= start_ts")
    return count_within(valid, anomalies, "plant_id", "start_ts", "end_ts", "anomalies").select(
        "prod_order_id",
        "plant_id",
        "start_ts",
        "end_ts",
        "anomalies",
        safe_ratio(F.col("scrap_qty"), F.col("planned_qty")).alias("scrap_rate"),
    )


def approx_telemetry_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plant and UTC day: exact reading count and approximate sensor percentiles."""
    probs = [0.5, 0.95, 0.99]
    agg = readings.groupBy("plant_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.percentile_approx("temperature_c", probs, accuracy).alias("t"),
        F.percentile_approx("vibration_mm_s", probs, accuracy).alias("v"),
    )
    return agg.select(
        "plant_id",
        "day",
        "readings",
        F.col("t")[0].alias("temp_p50"),
        F.col("t")[1].alias("temp_p95"),
        F.col("t")[2].alias("temp_p99"),
        F.col("v")[0].alias("vib_p50"),
        F.col("v")[1].alias("vib_p95"),
        F.col("v")[2].alias("vib_p99"),
    )


def approx_active_presses(telemetry: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct reporting presses per plant and UTC day (HLL sketch).

    The sketch keeps exact hashes while it is small, so small counts are
    exact, and it is mergeable for roll-ups over days or plants.
    """
    return telemetry.groupBy("plant_id", F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "press_id"), lg_k)).cast("bigint").alias("presses")
    )


# Reference SQL (DuckDB, raw tables as views) for the press and yield marts.

UNIQUE_READINGS_SQL = f"""
SELECT press_id, {utc_sql('ts')} AS ts, max(plant_id) AS plant_id,
       max(temperature_c) AS temperature_c, max(vibration_mm_s) AS vibration_mm_s
FROM press_telemetry
GROUP BY press_id, ts
"""

_ANOMALY_SQL = f"""
CASE WHEN temperature_c > {MAX_TEMP} AND vibration_mm_s > {MAX_VIBRATION} THEN 'both'
     WHEN temperature_c > {MAX_TEMP} THEN 'temperature'
     WHEN vibration_mm_s > {MAX_VIBRATION} THEN 'vibration' END
"""

TELEMETRY_ANOMALIES_SQL = f"""
SELECT press_id, plant_id, ts, temperature_c, vibration_mm_s, {_ANOMALY_SQL} AS anomaly
FROM ({UNIQUE_READINGS_SQL}) AS readings
WHERE {_ANOMALY_SQL} IS NOT NULL
"""

TELEMETRY_DAILY_SQL = f"""
SELECT press_id, CAST(ts AS DATE) AS day, max(plant_id) AS plant_id,
       count(*) AS readings, count(DISTINCT date_trunc('hour', ts)) AS hours_covered,
       count(*) FILTER (WHERE {_ANOMALY_SQL} IS NOT NULL) AS anomalies,
       min(temperature_c) AS min_temp, avg(temperature_c) AS mean_temp, max(temperature_c) AS max_temp,
       min(vibration_mm_s) AS min_vib, avg(vibration_mm_s) AS mean_vib, max(vibration_mm_s) AS max_vib
FROM ({UNIQUE_READINGS_SQL}) AS readings
GROUP BY press_id, CAST(ts AS DATE)
"""

PRODUCTION_YIELD_SQL = f"""
SELECT plant_id, CAST(start_ts AS DATE) AS day, count(*) AS orders,
       CAST(sum(planned_qty) AS BIGINT) AS planned_units,
       sum(actual_qty) / NULLIF(sum(planned_qty) FILTER (WHERE actual_qty IS NOT NULL), 0) AS attainment,
       sum(scrap_qty) / NULLIF(sum(planned_qty) FILTER (WHERE scrap_qty IS NOT NULL), 0) AS scrap_rate,
       sum(epoch(end_ts - start_ts) / 60.0) FILTER (WHERE end_ts >= start_ts)
           / NULLIF(sum(planned_qty) FILTER (WHERE end_ts >= start_ts), 0) AS minutes_per_unit
FROM (SELECT DISTINCT * FROM ({CONFORMED_PRODUCTION_ORDERS_SQL}) AS conformed) AS orders
WHERE planned_qty > 0 AND start_ts IS NOT NULL
GROUP BY plant_id, CAST(start_ts AS DATE)
"""

ANOMALY_OVERLAP_SQL = f"""
SELECT o.prod_order_id, o.plant_id, o.start_ts, o.end_ts, count(a.ts) AS anomalies,
       o.scrap_qty / NULLIF(o.planned_qty, 0) AS scrap_rate
FROM (
    SELECT DISTINCT * FROM ({CONFORMED_PRODUCTION_ORDERS_SQL}) AS conformed
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
) AS o
LEFT JOIN ({TELEMETRY_ANOMALIES_SQL}) AS a
  ON a.plant_id = o.plant_id AND a.ts >= o.start_ts AND a.ts < o.end_ts
GROUP BY o.prod_order_id, o.plant_id, o.sku, o.planned_qty, o.actual_qty, o.start_ts, o.end_ts, o.scrap_qty
"""
