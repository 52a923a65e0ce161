"""Recalls: which shipments carry tires that a disturbed press made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code
from supplylake.functions.running import add_totals, count_within, fold_before

STOCK = ["plant_id", "sku"]
UNITS_PER_PART = 1 << 20  # every span holds a unit at least, so this bounds the rows sorted together


def production_runs(orders: DataFrame, order_presses: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Runs that made tires, with their ``made`` units and whether anomalous readings ``disturbed`` them.

    ``orders`` are conformed production orders.  A run without a logged press
    made tires like any other, but is never disturbed.
    """
    made = orders.distinct().where("plant_id is not null and sku is not null and actual_qty > 0 and end_ts >= start_ts")
    runs = made.groupBy(*STOCK, "prod_order_id", "start_ts", "end_ts").agg(F.sum("actual_qty").alias("made"))
    presses = order_presses.groupBy(clean_code("prod_order_id").alias("prod_order_id")).agg(
        F.max("press_id").alias("press_id")
    )
    runs = runs.join(presses, "prod_order_id", "left")
    counted = count_within(runs, anomalies, "press_id", "start_ts", "end_ts", "anomalies")
    return counted.select(*STOCK, "prod_order_id", "start_ts", "end_ts", "made", (F.col("anomalies") > 0).alias("disturbed"))


def _spans(runs: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The units of each run and of each shipment, as ``first`` to before ``end`` in the order they were made.

    With ``made`` and ``sent`` counted up to a shipment, all shipments up to
    it have taken ``sent + min(0, least of made - sent so far)`` units: what
    stock could not serve at any earlier time was never taken from it.
    """
    sent = shipments.distinct().where("plant_id is not null and sku is not null and ship_ts is not null and shipped_qty > 0")
    sent = sent.groupBy(*STOCK, "shipment_id", F.col("ship_ts").alias("ts")).agg(F.sum("shipped_qty").alias("sent"))
    moves = runs.withColumn("ts", F.col("end_ts")).withColumn("is_sent", F.lit(False)).unionByName(
        sent.withColumn("is_sent", F.lit(True)), allowMissingColumns=True
    ).withColumn("day", F.to_date("ts"))
    order = ["ts", "is_sent", "prod_order_id", "start_ts", "shipment_id"]  # at one time runs end before shipments leave
    moves = fold_before(moves, STOCK, "day", order, ["made", "sent"], F.sum, add_totals)
    made = moves.where(~F.col("is_sent")).select(
        *STOCK, F.col("made_before").alias("first"), (F.col("made_before") + F.col("made")).alias("end"),
        "prod_order_id", "disturbed",
    )
    left = moves.where("is_sent").withColumn("left", F.col("made_before") - F.col("sent_before") - F.col("sent"))
    left = fold_before(left, STOCK, "day", ["ts", "shipment_id"], ["left"], F.min, F.least)
    taken = lambda upto, least: upto + F.least(F.lit(0), least)
    took = left.select(
        *STOCK, taken(F.col("sent_before"), F.col("left_before")).alias("first"),
        taken(F.col("sent_before") + F.col("sent"), F.least("left_before", "left")).alias("end"), "shipment_id",
    )
    return made, took.where("end > first")


def recall_trace(runs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Units of disturbed ``runs`` in each of the ``shipments`` (conformed rows) that carry some.

    Per plant and SKU, tires leave in the order they were made.  A shipment
    takes the oldest units in stock when it leaves; what it needs beyond them
    is older than the feeds and is not traced.

    Runs and shipments each cover the line of units without overlaps.  So the
    line is cut where any of them starts, and each piece belongs to the last run
    and the last shipment that started: no run is paired with shipments it never met.
    """
    made, took = _spans(runs, shipments)
    run = F.struct("first", "end", "prod_order_id", "disturbed")
    cuts = made.select(*STOCK, F.col("first").alias("cut"), run.alias("run")).unionByName(
        took.select(*STOCK, F.col("first").alias("cut"), F.struct("first", "end", "shipment_id").alias("shipment")),
        allowMissingColumns=True,
    )
    pieces = cuts.groupBy(*STOCK, "cut").agg(F.max("run").alias("run"), F.max("shipment").alias("shipment"))
    pieces = pieces.withColumn("part", F.floor(F.col("cut") / UNITS_PER_PART))
    pieces = fold_before(pieces, STOCK, "part", ["cut"], ["run", "shipment"], F.max, F.greatest)
    last = lambda name: F.coalesce(name, f"{name}_before").alias(name)
    pieces = pieces.select("cut", last("run"), last("shipment"))
    units: Column = F.least("run.end", "shipment.end") - F.col("cut")
    traced = pieces.where("run.disturbed and shipment is not null").select(
        "run.prod_order_id", "shipment.shipment_id", units.alias("units")
    )
    return traced.where("units > 0").groupBy("prod_order_id", "shipment_id").agg(F.sum("units").alias("units"))
