"""Stock, maintenance and refresh jobs on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from supplylake.functions.running import count_within, total_before
from supplylake.operators import maintenance, procurement, production, silver, stock
from supplylake.plans import gold, jobs
from supplylake.session import job_folder
from supplylake.sources.tables import read_table

from .compare import assert_same_rows

UTC = dt.timezone.utc
D = dt.date


def T(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def test_totals_run_over_parts_and_null_keys(spark):
    rows = [("a", 1, 1, 5), ("a", 1, 2, 7), ("a", 2, 3, 1), (None, 1, 1, 4), (None, 3, 9, 2), ("b", 2, 1, 3)]
    df = spark.createDataFrame(rows, "k string, part int, at int, n int")
    got = {(r.k, r.at): r.before for r in total_before(df, ["k"], "part", ["at"], "n").collect()}
    assert got == {("a", 1): 0, ("a", 2): 5, ("a", 3): 12, (None, 1): 0, (None, 9): 4, ("b", 1): 0}


def test_marks_on_the_start_count_and_on_the_end_do_not(spark):
    spans = [(1, "p", T(1), T(3)), (2, "p", T(1, 5), T(1, 5)), (3, None, T(1), T(3)), (4, "q", T(1), None), (5, "p", T(1), T(31)),
             (6, "p", T(3), T(1)), (7, "p", T(2, 12), T(3, 1)), (8, "p", T(2), T(3))]
    marks = [("p", T(1)), ("p", T(1)), ("p", T(2, 12)), ("p", T(3)), ("q", T(2)), (None, T(2))]
    got = count_within(
        spark.createDataFrame(spans, "id int, press string, a timestamp, b timestamp"),
        spark.createDataFrame(marks, "press string, ts timestamp"), "press", "a", "b", "n",
    )
    assert {r.id: r.n for r in got.collect()} == {1: 3, 2: 0, 3: 0, 4: 0, 5: 4, 6: 0, 7: 2, 8: 1}


def test_stock_goes_to_lines_in_due_order(spark):
    on_hand = spark.createDataFrame([(D(2025, 3, 17), "P", "S", 10)], "snapshot_date date, plant_id string, sku string, on_hand_qty int")
    lines = [(1, "p ", "S", 6, T(18)), (2, "P", "s", 8, T(19)), (3, "P", "S", 1, T(20)), (4, "P", "S", 5, T(17)), (5, "X", "S", 2, T(18))]
    lines.append(lines[0])  # an exact repeat
    sent = [(1, 2, T(17)), (2, 1, T(18))]  # the second leaves after the cut-off
    got = stock.stock_allocation(
        on_hand,
        spark.createDataFrame(lines, "line_id long, plant_id string, sku string, ordered_qty int, due_ts timestamp"),
        spark.createDataFrame(sent, "line_id long, shipped_qty int, ship_ts timestamp"),
        D(2025, 3, 17),
    )
    assert {r.line_id: (r.open_qty, r.allocated_qty, r.short_qty) for r in got.collect()} == {
        1: (4, 4, 0), 2: (8, 6, 2), 3: (1, 0, 1), 5: (2, 0, 2)
    }


def test_event_position_comes_from_one_copy(spark):
    at = T(1)
    rows = [("E", "S", at, "x", 9.0, None, T(4)), ("e", "s ", at, "X", 1.0, 2.0, T(3)), ("E", "S", at, "X", 1.0, 5.0, T(5)), ("E", "Z", at, "X", None, 3.0, T(5))]
    schema = "event_id string, shipment_id string, event_ts timestamp, status string, lat double, lon double, received_ts timestamp"
    got = silver.merge_event_copies(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.shipment_id, r.lat, r.lon, r.received_ts.day, r.copies) for r in got) == [("S", 1.0, 5.0, 3, 3), ("Z", None, None, 5, 1)]


def test_lead_time_uses_the_last_receipt(spark):
    orders = [("1", "a", "OPEN", D(2025, 1, 1), D(2025, 1, 5)), ("2", "A ", None, D(2025, 1, 1), None), ("3", "A", "cancelled", D(2025, 1, 1), None)]
    receipts = [("1", D(2025, 1, 4), 5), ("1", D(2025, 1, 7), 5), ("1", D(2025, 2, 1), -1), ("2", D(2025, 1, 3), 1), ("9", D(2025, 1, 3), 1)]
    got = procurement.actual_lead_time(
        spark.createDataFrame(orders, "cloud_po_id string, supplier_id string, status string, order_date date, expected_delivery_date date"),
        spark.createDataFrame(receipts, "cloud_po_id string, receipt_date date, received_qty int"),
    )
    assert_same_rows(got.collect(), [("A", 2, 2, 4.0, 4.0, 4.0, 5.6, 1, 1.0)])


def test_forecast_ranks_and_is_calibrated(spark, sf001):
    rows = jobs.press_anomaly_forecast_job(spark, sf001).toPandas()
    hits = rows.next_is_anomalous
    ranks = rows.probability.rank()
    n = int(hits.sum())
    auc = (ranks[hits].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    loss = lambda p: -(hits * p.map(math.log) + ~hits * (1 - p).map(math.log)).mean()
    assert auc >= 0.8
    assert loss(rows.probability) < loss(rows.probability * 0 + hits.mean())


def test_forecast_does_not_look_ahead(spark):
    start = T(2)
    rows = [("p", T(1, h), "P", 95.0 if h in (3, 4, 5) else 85.0, 0.5) for h in range(24)]
    rows += [("p", T(2, h), "P", 85.0, 0.5) for h in range(6)]
    schema = "press_id string, ts timestamp, plant_id string, temperature_c double, vibration_mm_s double"

    def forecast(changed):
        got = maintenance.press_anomaly_forecast(spark.createDataFrame(changed, schema), start).collect()
        return {r.ts: r.probability for r in got}

    before, after = forecast(rows), forecast(rows[:-2] + [(*r[:3], 99.0, 2.0) for r in rows[-2:]])
    late = sorted(before)[-1]
    assert {t: p for t, p in before.items() if t < late} == {t: p for t, p in after.items() if t < late}


def test_forecast_spreads_readings_that_share_a_pattern(spark):
    rows = [(f"press {n}", T(day, hour), "P", 85.0, 0.5) for n in range(32) for day in (1, 2) for hour in range(24)]
    schema = "press_id string, ts timestamp, plant_id string, temperature_c double, vibration_mm_s double"
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in fixed}
    try:
        for name, value in fixed.items():
            spark.conf.set(name, value)
        got = maintenance.press_anomaly_forecast(spark.createDataFrame(rows, schema), T(2))
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 32 * 23
    assert max(sizes) < sum(sizes) / 2


def test_copies_of_readings_meet_only_after_the_shuffle(spark, capsys):
    rows = [("p", T(1), "P", None, 0.5), ("p", T(1), "P", 95.0, None), ("p", T(1), "Q", 91.0, 0.4), ("p", T(2), "P", None, None),
            ("q", T(1), None, 80.0, 0.1), (None, T(1), "P", 1.0, None), (None, T(1), "P", None, 2.0)]
    schema = "press_id string, ts timestamp, plant_id string, temperature_c double, vibration_mm_s double"
    got = production.unique_readings(spark.createDataFrame(rows, schema).repartition(3))
    assert_same_rows(got.collect(), [
        ("p", T(1), "Q", 95.0, 0.5), ("p", T(2), "P", None, None), ("q", T(1), None, 80.0, 0.1), (None, T(1), "P", 1.0, 2.0)
    ])
    got.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_refresh_replaces_whole_marts(spark, odd):
    names = ("inventory_snapshot", "purchase_orders", "demand_lines", "shipments", "shipment_events")
    feeds = {name: read_table(spark, odd, name) for name in names}
    folder = job_folder(spark, "refresh-test")
    health = "kpi = 'pct_skus_below_safety' and period is not null"
    before = {r.period for r in gold.gold_refresh(spark, feeds, folder, jobs.AS_OF).where(health).collect()}
    gone = max(before)
    feeds["inventory_snapshot"] = feeds["inventory_snapshot"].where(~silver.parse_date("snapshot_date").eqNullSafe(gone))
    after = {r.period for r in gold.gold_refresh(spark, feeds, folder, jobs.AS_OF).where(health).collect()}
    assert after == before - {gone}
