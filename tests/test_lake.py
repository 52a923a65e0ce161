"""Files keep every value, and marts take extreme input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylake.operators import inventory, procurement
from supplylake.plans import medallion
from supplylake.sources import lake
from supplylake.sources.feeds import INVENTORY, PURCHASE_ORDERS

# deliberately awkward text, made up for the test
TEXTS = ["a\nb", "a\r\nb", 'say "hi", ok', "\\N", "\\\\N", "", None, "  x ", "\\", "é;\t"]


@pytest.mark.parametrize("feed", [INVENTORY, PURCHASE_ORDERS])
def test_bronze_copy_keeps_awkward_text(spark, tmp_path, feed):
    columns = feed.text_columns
    rows = [(*[TEXTS[(i + k) % len(TEXTS)] for k in range(len(columns))], dt.date(2025, 1, 1 + i % 2)) for i in range(20)]
    schema = ", ".join(f"{c} string" for c in columns) + ", ingest_date date"
    lake.bronze_dated_copy(spark.createDataFrame(rows, schema), str(tmp_path), feed)
    read = lake.bronze_glob_scan(spark, str(tmp_path), feed)
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(rows, key=repr)


def land(folder, day, *lines, feed=INVENTORY):
    path = folder / feed.landing_path("landing") / f"ingest_date={day}"
    path.mkdir(parents=True, exist_ok=True)
    (path / "stock.csv").write_bytes("\n".join(lines).encode() + b"\n")


def test_a_ragged_line_is_quarantined_and_the_others_load(spark, tmp_path):
    header = ",".join(INVENTORY.text_columns)
    ragged = ["2025-01-01,P1,A,1", '2025-01-01,"P\n1",A,1,2,3']  # made up for the test
    land(tmp_path, "2025-01-01", header, "2025-01-01, P1,,\"\",\\N", ragged[0], '"a ""b"",\r\n",,,,"x"', ragged[1])
    land(tmp_path, "2025-01-02", header, "2025-01-02,P1,A,4,5")
    roots = f"{tmp_path}/landing", f"{tmp_path}/bronze", f"{tmp_path}/quarantine"

    def load(**options):
        read = lake.load_landed_lines(spark, *roots, INVENTORY, **options)
        good = sorted((tuple(r)[:5] for r in lake.bronze_glob_scan(spark, roots[1], INVENTORY).collect()), key=repr)
        return read, good, sorted(r.malformed_line for r in lake.quarantined_lines(spark, roots[2], INVENTORY).collect())

    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    good = [('a "b",\r\n', None, None, None, "x"), ("2025-01-01", " P1", None, "", "\\N"), ("2025-01-02", "P1", "A", "4", "5")]
    assert load() == ({day: 4, other: 1}, sorted(good, key=repr), sorted(ragged))
    assert load(days=[other]) == ({other: 1}, sorted(good, key=repr), sorted(ragged))
    files = {r.landed_file.rsplit("/", 2)[-2] for r in lake.quarantined_lines(spark, roots[2], INVENTORY).collect()}
    assert files == {"ingest_date=2025-01-01"}
    land(tmp_path, "2025-01-01", header, ragged[0])  # sent again, now without a single good line
    assert load(days=[day]) == ({day: 1}, good[-1:], ragged[:1])
    land(tmp_path, "2025-01-01", ",".join(reversed(INVENTORY.text_columns)), "5,4,A,P1,2025-01-01")
    with pytest.raises(Exception, match="header"):
        load()


def test_lineage_scans_bronze_once_and_shows_lost_rows(spark, tmp_path, monkeypatch):
    stock, orders = (",".join(feed.text_columns) for feed in (INVENTORY, PURCHASE_ORDERS))
    land(tmp_path, "2025-01-01", stock, "2025-01-01,P,A,1,2", "2025-01-01,P,A")  # cut short for the test
    land(tmp_path, "2025-01-02", stock, "2025-01-02,P,A,1,2", "2025-01-02,P,A,1,2", "2025-01-02,P,LOST,,")
    land(tmp_path, "2025-01-03", stock, "2025-01-03")  # not one good line
    land(tmp_path, "2025-01-01", orders, ",".join("1" for _ in PURCHASE_ORDERS.text_columns), feed=PURCHASE_ORDERS)
    scan, copy, scans = medallion.bronze_glob_scan, lake.bronze_dated_copy, []
    monkeypatch.setattr(medallion, "bronze_glob_scan", lambda *a: scans.append(a) or scan(*a))

    def bronze(lake_root):
        rows = medallion.landing_to_gold(spark, f"{tmp_path}/landing", f"{tmp_path}/{lake_root}").where("ingest_date is not null").collect()
        return {(r.target.rsplit("/", 1)[-1], r.ingest_date.day): tuple(r)[3:] for r in rows}

    whole = {("inventory_snapshot", 1): (2, 1, 1), ("inventory_snapshot", 2): (3, 3, 0), ("inventory_snapshot", 3): (1, 0, 1), ("purchase_orders", 1): (1, 1, 0)}
    assert bronze("whole") == whole
    assert len(scans) == 2  # one for each feed
    monkeypatch.setattr(lake, "bronze_dated_copy", lambda rows, *a, **options: copy(rows.where("sku <> 'LOST'"), *a, **options))
    assert bronze("lossy") == whole | {("inventory_snapshot", 2): (3, 2, 0)}


def test_csv_export_keeps_line_breaks(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    rows = [("1", "a\nb"), ("2", 'x "y"'), ("3", None)]
    lake.csv_export(spark.createDataFrame(rows, schema), f"{tmp_path}/out", ["id", "name"])
    assert sorted(map(tuple, lake.csv_read(spark, f"{tmp_path}/out", schema).collect())) == rows


def test_only_storage_failures_are_tried_again():
    tries = []

    def fail(error):
        tries.append(error)
        if len(tries) == 1:
            raise error
        return "done"

    assert lake._with_retry(lambda: fail(OSError("disk")), 1, 0) == "done"
    tries.clear()
    with pytest.raises(ValueError):
        lake._with_retry(lambda: fail(ValueError("wrong header")), 1, 0)
    assert len(tries) == 1


def test_one_huge_cost_stops_nothing(spark):
    day = dt.date(2025, 1, 1)
    rows = [("S", "OPEN", day, day, 2, 1e40), ("T", "OPEN", day, day, 3, 1.5), ("T", "OPEN", day, day, 1, 0.12345678)]
    orders = spark.createDataFrame(
        rows, "supplier_id string, status string, order_date date, expected_delivery_date date, order_qty int, unit_cost_usd double"
    )
    spend = {r.supplier_id: r.spend for r in procurement.supplier_spend(orders, dt.datetime(2025, 2, 1)).collect()}
    assert spend == {"S": pytest.approx(2e40), "T": pytest.approx(4.62345678)}


def test_trend_and_sketch_take_extreme_values(spark):
    rows = [("P", sku, dt.date(2025, 1, d), q, 0, 0) for sku, d, q in (("", 1, -(2**31)), ("", 2, 2**31 - 1), ("a", 1, 1))]
    stock = spark.createDataFrame(
        rows, "plant_id string, sku string, snapshot_date date, on_hand_qty int, safety_stock_qty int, is_below_safety int"
    )
    assert [r.change for r in inventory.inventory_trend(stock).collect()] == [None, None, None]
    counts = inventory.approx_inventory_health(stock).where(F.col("snapshot_date") == dt.date(2025, 1, 1))
    assert [r.sku_count for r in counts.collect()] == [2]


def test_projection_counts_a_repeated_shipment_once(spark):
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    stock = spark.createDataFrame([("A", start, 10)], "sku string, snapshot_date date, on_hand_qty int")
    orders = spark.createDataFrame([], "sku string, status string, expected_delivery_date date, order_qty int")
    due = dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(1, "A", 8, due)], "line_id long, sku string, ordered_qty int, due_ts timestamp")
    shipped = (1, 3, dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc))
    shipments = spark.createDataFrame([shipped, shipped], "line_id long, shipped_qty int, ship_ts timestamp")
    row = inventory.inventory_projection(stock, orders, lines, shipments, start, end).first()
    assert (row.demand, row.projected, row.shortage) == (5, 5, 0)
