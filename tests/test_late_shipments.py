"""The forecast of missed ETAs: its quality, and that it never looks ahead."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from supplylake.operators import fulfilment, logistics
from supplylake.plans import jobs
from supplylake.sources.tables import read_table


def test_forecast_ranks_and_is_calibrated(spark, sf001):
    rows = jobs.late_shipment_forecast_job(spark, sf001).toPandas()
    late, n = rows.was_late, int(rows.was_late.sum())
    auc = (rows.probability.rank()[late].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    loss = lambda p: -(late * p.map(math.log) + ~late * (1 - p).map(math.log)).mean()
    assert auc >= 0.75
    assert loss(rows.probability) < loss(rows.probability * 0 + late.mean())


def test_later_events_change_no_probability(spark, sf001):
    start = jobs.FORECAST_START
    events = read_table(spark, sf001, "shipment_events")
    late = F.col("event_ts") >= F.lit(start)
    moved = events.withColumn("event_ts", F.when(late, F.col("event_ts") + dt.timedelta(hours=9)).otherwise(F.col("event_ts")))

    def forecast(rows):
        sent = fulfilment.shipment_delivery(jobs.shipments(spark, sf001), rows, jobs.AS_OF)
        return {(r.shipment_id, r.ship_ts): r.probability for r in logistics.late_shipment_forecast(sent, start).collect()}

    before, after = forecast(events), forecast(moved)
    both = before.keys() & after.keys()
    assert len(both) > 100
    assert all(math.isclose(before[key], after[key]) for key in both)


def test_no_history_gives_even_odds(spark):
    at = lambda day: dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)
    rows = [("s", None, None, None, at(2), at(3), None, "OVERDUE"), ("t", "c", "p", "d", at(2), at(3), at(3), "ON_TIME"), ("u", "c", "p", "d", at(2), None, at(3), None)]
    schema = "shipment_id string, carrier string, plant_id string, destination_dc string, ship_ts timestamp, eta_ts timestamp, delivered_ts timestamp, outcome string"
    got = logistics.late_shipment_forecast(spark.createDataFrame(rows, schema), at(1)).collect()
    assert {(r.shipment_id, r.was_late, r.probability) for r in got} == {("s", True, 0.5), ("t", False, 0.5)}
