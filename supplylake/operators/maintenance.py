"""Press maintenance: what anomalous readings cost in scrap, and when the next one is due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, safe_ratio
from supplylake.functions.running import count_within
from supplylake.operators.production import TELEMETRY_ANOMALIES_SQL, anomaly_label
from supplylake.operators.silver import CONFORMED_PRODUCTION_ORDERS_SQL

MEMORY = 6  # earlier readings that a forecast looks at
PRIOR = 20.0  # readings' worth of trust in the overall share, which steadies rare patterns


def press_scrap_impact(orders: DataFrame, order_presses: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per press: scrap rate of runs with anomalous readings of that press, and of all other runs.

    ``orders`` are conformed production orders; distinct rows with a valid
    time span, a planned and a scrap quantity count as runs.  A reading inside
    two overlapping runs counts for both.
    """
    runs = orders.distinct().where("end_ts >= start_ts and planned_qty > 0 and scrap_qty is not null")
    presses = order_presses.groupBy(clean_code("prod_order_id").alias("prod_order_id")).agg(
        F.max("press_id").alias("press_id")
    )
    runs = runs.join(presses.where(F.col("press_id").isNotNull()), "prod_order_id")
    counted = count_within(runs, anomalies, "press_id", "start_ts", "end_ts", "anomalies")
    disturbed = F.col("anomalies") > 0
    rate = lambda runs: safe_ratio(F.sum(F.when(runs, F.col("scrap_qty"))), F.sum(F.when(runs, F.col("planned_qty"))))
    return counted.groupBy("press_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(disturbed).alias("disturbed_runs"),
        F.sum("anomalies").alias("anomalies"),
        rate(disturbed).alias("disturbed_scrap_rate"),
        rate(~disturbed).alias("clean_scrap_rate"),
    )


def press_anomaly_forecast(readings: DataFrame, start: dt.datetime) -> DataFrame:
    """For each reading from ``start`` on that has a next one: how likely the next is anomalous.

    Anomalies come in bursts, so the forecast goes by which of a press's last
    ``MEMORY`` readings were anomalous.  The share of anomalous next readings
    after each such pattern is learned from readings before ``start``; a rare
    pattern leans on the overall share.  There are at most ``2**MEMORY``
    patterns, whatever the number of readings.
    """
    by_time = Window.partitionBy("press_id").orderBy("ts")
    bad = F.coalesce(anomaly_label().isNotNull(), F.lit(False)).cast("int")
    flagged = readings.select("press_id", "ts", bad.alias("bad"))
    pattern = sum((F.coalesce(F.lag("bad", n).over(by_time), F.lit(0)) * 2**n for n in range(1, MEMORY)), F.col("bad"))
    pairs = flagged.select(
        "press_id", "ts", pattern.alias("pattern"),
        F.lead("bad").over(by_time).alias("next_bad"), F.lead("ts").over(by_time).alias("next_ts"),
    ).where(F.col("next_ts").isNotNull())

    known = pairs.where(F.col("next_ts") < F.lit(start)).groupBy("pattern").agg(
        F.sum("next_bad").alias("hits"), F.count(F.lit(1)).alias("seen")
    )
    overall = known.agg(
        ((F.coalesce(F.sum("hits"), F.lit(0)) + 1) / (F.coalesce(F.sum("seen"), F.lit(0)) + 2)).alias("share")
    )
    patterns = readings.sparkSession.range(2**MEMORY).select(F.col("id").alias("pattern"))
    learned = patterns.join(known, "pattern", "left").join(overall, F.lit(True)).select(
        "pattern",
        (
            (F.coalesce("hits", F.lit(0)) + PRIOR * F.col("share")) / (F.coalesce("seen", F.lit(0)) + PRIOR)
        ).alias("probability"),
    )
    # most readings share one pattern, so they must not be dealt out by it; the patterns are few enough to send to all
    return pairs.where(F.col("ts") >= F.lit(start)).join(F.broadcast(learned), "pattern").select(
        "press_id", "ts", (F.col("next_bad") == 1).alias("next_is_anomalous"), "probability"
    )


# Reference SQL (DuckDB, raw tables as views).

PRESS_SCRAP_IMPACT_SQL = f"""
WITH presses AS (
    SELECT {clean_code_sql('prod_order_id')} AS prod_order_id, max(press_id) AS press_id FROM order_presses GROUP BY 1
), runs AS (
    SELECT row_number() OVER () AS run, press_id, start_ts, end_ts, planned_qty, scrap_qty
    FROM (SELECT DISTINCT * FROM ({CONFORMED_PRODUCTION_ORDERS_SQL}) AS conformed) AS orders
    JOIN presses USING (prod_order_id)
    WHERE end_ts >= start_ts AND planned_qty > 0 AND scrap_qty IS NOT NULL AND press_id IS NOT NULL
), counted AS (
    SELECT r.run, r.press_id, r.planned_qty, r.scrap_qty, count(a.ts) AS anomalies
    FROM runs AS r
    LEFT JOIN ({TELEMETRY_ANOMALIES_SQL}) AS a
      ON a.press_id = r.press_id AND a.ts >= r.start_ts AND a.ts < r.end_ts
    GROUP BY ALL
)
SELECT press_id, count(*) AS runs, count(*) FILTER (WHERE anomalies > 0) AS disturbed_runs,
       CAST(sum(anomalies) AS BIGINT) AS anomalies,
       sum(scrap_qty) FILTER (WHERE anomalies > 0) / sum(planned_qty) FILTER (WHERE anomalies > 0)
           AS disturbed_scrap_rate,
       sum(scrap_qty) FILTER (WHERE anomalies = 0) / sum(planned_qty) FILTER (WHERE anomalies = 0)
           AS clean_scrap_rate
FROM counted
GROUP BY press_id
"""
