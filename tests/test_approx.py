"""Approximate marts stay within their stated error of the exact answer.

Distinct counts must be within 5% (exact below 100).  An approximate
percentile must be an observed value whose rank lies within 1% of the
group's size (at least one rank) of the exact rank p * (n - 1).
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from supplylake.operators import inventory, procurement
from supplylake.plans import jobs

from .conftest import duck


def _count_ok(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def _rank_ok(value, ordered: list, p: float) -> bool:
    n = len(ordered)
    lo, hi = bisect.bisect_left(ordered, value), bisect.bisect_right(ordered, value) - 1
    if lo > hi:
        return False
    target, slack = p * (n - 1), max(1.0, 0.01 * n)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_inventory_health(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r[0], r[1]): r for r in jobs.approx_inventory_health_job(spark, folder).collect()}
    exact = {(r[0], r[1]): r for r in duck(folder).execute(inventory.GOLD_INVENTORY_HEALTH_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, row in got.items():
        want = exact[key]
        assert (row[2], row[3]) == (want[2], want[3])
        assert _count_ok(row[4], want[4])
        if row[4] and row[3] is not None:
            assert row[5] == pytest.approx(row[3] / row[4])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_active_presses(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = (
        jobs.readings(spark, folder)
        .groupBy("plant_id", F.to_date("ts").alias("day"))
        .agg(F.count_distinct("press_id").alias("n"))
    )
    want = {(r[0], r[1]): r[2] for r in exact.collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_active_presses_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(_count_ok(got[k], want[k]) for k in got)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_lead_time_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values = defaultdict(list)
    for supplier, days in procurement.lead_time_orders(jobs.latest_purchase_orders(spark, folder)).collect():
        values[supplier].append(days)
    result = jobs.approx_lead_time_quantiles_job(spark, folder).collect()
    assert {r["supplier_id"] for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r["supplier_id"]])
        assert r["orders"] == len(ordered)
        assert _rank_ok(r["median_days"], ordered, 0.5)
        assert _rank_ok(r["p90_days"], ordered, 0.9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_telemetry_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    temps, vibs, counts = defaultdict(list), defaultdict(list), defaultdict(int)
    rows = jobs.readings(spark, folder).select(
        "plant_id", F.to_date("ts").alias("day"), "temperature_c", "vibration_mm_s"
    )
    for plant, day, temp, vib in rows.collect():
        counts[(plant, day)] += 1
        if temp is not None:
            temps[(plant, day)].append(temp)
        if vib is not None:
            vibs[(plant, day)].append(vib)
    result = jobs.approx_telemetry_quantiles_job(spark, folder).collect()
    assert {(r["plant_id"], r["day"]) for r in result} == set(counts)
    for r in result:
        key = (r["plant_id"], r["day"])
        assert r["readings"] == counts[key]
        for prefix, pool in (("temp", temps), ("vib", vibs)):
            ordered = sorted(pool[key])
            for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
                value = r[f"{prefix}_{col}"]
                if not ordered:
                    assert value is None
                else:
                    assert _rank_ok(value, ordered, p)
