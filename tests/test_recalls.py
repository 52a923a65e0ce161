"""Tires traced from disturbed runs to shipments, against a queue worked off one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict, deque

import pytest

from supplylake.operators import production, recalls
from supplylake.plans import jobs
from supplylake.sources.tables import read_table

from .compare import assert_same_rows

UTC = dt.timezone.utc
RUN = "plant_id string, sku string, prod_order_id string, start_ts timestamp, end_ts timestamp, made long, disturbed boolean"
SHIPMENT = "plant_id string, sku string, shipment_id string, ship_ts timestamp, shipped_qty int"


def T(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def worked_off(runs, shipments):
    """The same trace, moving units through a queue per plant and SKU."""
    first = lambda v: (v is not None, v or "")  # NULL first
    moves = [((r.end_ts, 0, first(r.prod_order_id), r.start_ts), r) for r in runs]
    moves += [((s.ship_ts, 1, first(s.shipment_id)), s) for s in shipments]
    stock, traced = defaultdict(deque), Counter()
    for (_, is_sent, *_), move in sorted(moves, key=lambda m: m[0]):
        queue = stock[move.plant_id, move.sku]
        if not is_sent:
            queue.append([move.made, move])
            continue
        wanted = move.shipped_qty
        while wanted and queue:
            units = min(wanted, queue[0][0])
            wanted -= units
            queue[0][0] -= units
            if queue[0][1].disturbed:
                traced[queue[0][1].prod_order_id, move.shipment_id] += units
            if not queue[0][0]:
                queue.popleft()
    return [(*key, units) for key, units in traced.items()]


def test_oldest_tires_leave_first(spark):
    runs = [
        ("P", "S", "a", T(1), T(2), 10, True),
        ("P", "S", "b", T(1), T(3), 5, False),
        ("P", "S", "c", T(3), T(5), 8, True),
        ("P", "other", "d", T(1), T(2), 9, True),
    ]
    sent = [
        ("P", "S", "early", T(1), 50),  # leaves before anything was made
        ("P", "S", "1", T(2), 4),  # at the moment run a ends
        ("P", "S", "2", T(4), 20),  # takes all 11 units in stock, the other 9 are older
        ("P", "S", "3", T(6), 3),
        ("P", "S", "3", T(6), 3),  # an exact repeat
        ("P", None, "4", T(6), 3),
    ]
    got = recalls.recall_trace(spark.createDataFrame(runs, RUN), spark.createDataFrame(sent, SHIPMENT))
    assert_same_rows(got.collect(), [("a", "1", 4), ("a", "2", 6), ("c", "3", 3)])


def test_runs_are_disturbed_by_their_own_press(spark):
    orders = [("A", "P", "S", 9, T(1), T(2)), ("B", "P", "S", 9, T(2), T(3)), ("C", "P", "S", 9, T(1), T(9)), ("D", "P", "S", 0, T(1), T(9))]
    got = recalls.production_runs(
        spark.createDataFrame(orders, "prod_order_id string, plant_id string, sku string, actual_qty int, start_ts timestamp, end_ts timestamp"),
        spark.createDataFrame([("a ", "x"), ("b", "x"), ("D", "x")], "prod_order_id string, press_id string"),
        spark.createDataFrame([("x", T(2))], "press_id string, ts timestamp"),
    )
    assert {r.prod_order_id: r.disturbed for r in got.collect()} == {"A": False, "B": True, "C": False}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trace_equals_the_queue(spark, request, tables):
    folder = request.getfixturevalue(tables)
    anomalies = production.telemetry_anomalies(jobs.readings(spark, folder))
    runs = recalls.production_runs(
        jobs.production_orders(spark, folder), read_table(spark, folder, "order_presses"), anomalies
    ).collect()
    sent = jobs.shipments(spark, folder).distinct().where(
        "plant_id is not null and sku is not null and ship_ts is not null and shipped_qty > 0"
    )
    expected = worked_off(runs, sent.collect())
    assert expected or tables == "odd"
    assert_same_rows(jobs.recall_trace_job(spark, folder).collect(), expected)
