"""Core rules on small hand-built rows, checked against values worked out by hand.

All rows here are made up for the tests; several are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from supplylake.functions.parse import parse_date, parse_decimal, parse_int, parse_utc_timestamp
from supplylake.operators import history, quality, silver
from supplylake.plans import medallion
from supplylake.session import job_folder

D = dt.date


def test_typing_rules_on_malformed_text(spark):
    texts = [
        ("12.7", "2025-03-01", "2025-03-01T10:00:00Z", "12.50"),
        (" +45 ", "2025-03-01T08:00", "2025-03-01 10:00:00+00:00", " 3 "),
        ("-3", "2025-02-30", "2025-03-01T10:00:00+02:00", "12,50"),
        ("1e3", "03/01/2025", "2025-13-01T10:00:00Z", ""),
        ("2147483648", " 2025-03-02 extra", "2025-03-01T10:00Z", "-.5"),
        (None, None, None, None),
        ("", "", "", "abc"),
    ]
    df = spark.createDataFrame(texts, "i string, d string, t string, x string")
    got = df.select(
        parse_int("i").alias("i"),
        parse_date("d").alias("d"),
        parse_utc_timestamp("t").alias("t"),
        parse_decimal("x").alias("x"),
    ).collect()
    assert [r.i for r in got] == [12, 45, -3, None, None, None, None]
    assert [r.d for r in got] == [D(2025, 3, 1), D(2025, 3, 1), None, None, D(2025, 3, 2), None, None]
    assert [r.t for r in got] == [
        dt.datetime(2025, 3, 1, 10),
        dt.datetime(2025, 3, 1, 10),
        None,
        None,
        None,
        None,
        None,
    ]
    assert [r.x for r in got] == [12.5, 3.0, None, None, -0.5, None, None]


def test_history_opens_a_version_at_each_change(spark):
    obs = spark.createDataFrame(
        [
            ("S1", D(2025, 1, 1), "Acme", "DE"),
            ("S1", D(2025, 1, 2), "ACME", "de"),  # same when case is ignored
            ("S1", D(2025, 1, 5), "Beta", "DE"),
            ("S1", D(2025, 1, 9), "Acme", "DE"),  # back to A: a third version
            ("S2", D(2025, 1, 3), None, "US"),
            ("S2", D(2025, 1, 4), None, "US"),  # NULL equals NULL
        ],
        "supplier_id string, obs_date date, supplier_name string, supplier_country string",
    )
    rows = history.scd2_supplier(obs).orderBy("supplier_id", "version").collect()
    assert [(r.supplier_id, r.version, r.supplier_name, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("S1", 1, "Acme", D(2025, 1, 1), D(2025, 1, 5), False),
        ("S1", 2, "Beta", D(2025, 1, 5), D(2025, 1, 9), False),
        ("S1", 3, "Acme", D(2025, 1, 9), None, True),
        ("S2", 1, None, D(2025, 1, 3), None, True),
    ]


def test_as_of_join_boundaries(spark):
    hist = spark.createDataFrame(
        [("P", 1, D(2025, 1, 5), D(2025, 1, 10)), ("P", 2, D(2025, 1, 10), None)],
        "sku string, version int, valid_from date, valid_to date",
    )
    facts = spark.createDataFrame(
        [(1, "P", D(2025, 1, 4)), (2, "P", D(2025, 1, 5)), (3, "P", D(2025, 1, 10)), (4, "P", None), (5, "Q", D(2025, 1, 6))],
        "id int, sku string, at date",
    )
    got = {r.id: r.version for r in history.as_of_join(facts, hist, "sku", "at").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: None, 5: None}


def test_incremental_merge_equals_full_rebuild_and_leaves_other_buckets_alone(spark):
    schema = "sku string, obs_date date, product_name string, category string"
    first = [(sku, D(2025, 1, 1), "x", "C1") for sku in "ABCDEFGH"]
    later = [("A", D(2025, 3, 1), "y", "C1")]
    late = [("A", D(2025, 2, 1), "z", "C1"), ("A", D(2025, 3, 1), "yy", "C1")]  # a correction of the same day too
    folder = job_folder(spark, "merge-test")

    def files():
        return {name for name in spark.read.parquet(f"{folder}/history").inputFiles()}

    seen = []
    for i, batch in enumerate([first, later, late, later]):
        rows = spark.createDataFrame(batch, schema)
        medallion.merge_observations(spark, rows, folder, "sku", history.scd2_product)
        seen.append(files())
    full = history.scd2_product(spark.createDataFrame(first + later + late, schema))
    merged = spark.read.parquet(f"{folder}/history").select(*full.columns)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, full.collect()))
    assert [(r.product_name, r.valid_from) for r in merged.where("sku = 'A'").orderBy("version").collect()] == [
        ("x", D(2025, 1, 1)), ("z", D(2025, 2, 1)), ("yy", D(2025, 3, 1))
    ]
    assert all(len(before - after) == 1 for before, after in zip(seen, seen[1:]))  # only the bucket of A is rewritten


def test_upserts_are_idempotent_and_keep_null_key_rows_once(spark):
    schema = "snapshot_date date, plant_id string, sku string, on_hand_qty int, safety_stock_qty int, ingest_date date"
    rows = [
        (D(2025, 1, 1), "P1", "A", 10, 5, D(2025, 1, 1)),
        (D(2025, 1, 1), "P1", "A", 12, 5, D(2025, 1, 2)),  # restated a day later: wins
        (D(2025, 1, 2), "P1", "A", 7, 5, D(2025, 1, 2)),
        (D(2025, 1, 2), None, "A", 1, 1, D(2025, 1, 2)),  # NULL key part: kept once
        (D(2025, 1, 2), None, "A", 1, 1, D(2025, 1, 2)),
    ]
    typed = silver.below_safety_flag(spark.createDataFrame(rows, schema))
    typed = typed.select("snapshot_date", "plant_id", "sku", "on_hand_qty", "safety_stock_qty", "is_below_safety", "ingest_date")
    folder = job_folder(spark, "upsert-test")
    days = [D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 1), D(2025, 1, 2)]
    out = medallion.upsert_inventory_days(spark, typed, f"{folder}/t", days)
    got = sorted(((r.snapshot_date, r.plant_id, r.on_hand_qty) for r in out.collect()), key=repr)
    assert got == sorted(
        [(D(2025, 1, 1), "P1", 12), (D(2025, 1, 2), None, 1), (D(2025, 1, 2), "P1", 7)], key=repr
    )


def test_run_log_alerts(spark):
    ts = dt.datetime
    runs = spark.createDataFrame(
        [
            ("r1", "ingest_a", ts(2025, 1, 1, 0), ts(2025, 1, 1, 0, 5), "SUCCEEDED"),
            ("r2", "ingest_a", ts(2025, 1, 1, 3), ts(2025, 1, 1, 3, 20), "failed "),
            ("r3", "ingest_a", ts(2025, 1, 1, 4), None, "RUNNING"),
        ],
        T.StructType(
            [
                T.StructField("run_id", T.StringType()),
                T.StructField("pipeline", T.StringType()),
                T.StructField("start_ts", T.TimestampType()),
                T.StructField("end_ts", T.TimestampType()),
                T.StructField("status", T.StringType()),
            ]
        ),
    )
    got = sorted((r.run_id, r.alert, r.detail_seconds) for r in quality.pipeline_run_alerts(runs, 900, 2 * 3600).collect())
    assert got == [("r2", "FAILED", None), ("r2", "GAP", 3 * 3600), ("r2", "SLOW", 20 * 60)]


def test_orphan_keys_ignore_null_children(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "line_id bigint")
    parent = spark.createDataFrame([(2,)], "line_id bigint")
    got = sorted(tuple(r) for r in quality.dq_orphan_keys(child, parent, ["line_id"]).collect())
    assert got == [(1, 2)]


def test_rejected_shipments_are_reported_per_reason(spark):
    good = ("S1", "P", "c", "K", "5", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", "created", "DC", None)
    rows = [good, (" ", *good[1:4], "-1", *good[5:]), (*good[:4], "x", good[6], good[5], "LOST", "DC", "1,2"), (*good[:4], "", None, " ", "DELAYED", "DC", "7")]
    names = ("shipment_id", "plant_id", "carrier", "sku", "shipped_qty", "ship_ts", "eta_ts", "status", "destination_dc", "line_id")
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    cleansed = silver.cleanse_shipments(raw)
    assert sorted(r.reject_reasons for r in cleansed.collect()) == [
        [], [], ["bad_int", "bad_status", "time_order"], ["missing_key", "negative_qty"]
    ]
    report = {r.rule_name: tuple(r)[1:] for r in quality.reject_report(cleansed, silver.SHIPMENT_REASONS).collect()}
    assert report == {
        "missing_key": (4, 1, 0.25), "bad_int": (4, 1, 0.25), "negative_qty": (4, 1, 0.25),
        "bad_timestamp": (4, 0, 0.0), "time_order": (4, 1, 0.25), "bad_status": (4, 1, 0.25),
    }
    nothing = quality.reject_report(cleansed.where("false"), silver.SHIPMENT_REASONS).collect()
    assert [(r.rows_checked, r.rows_failed) for r in nothing] == [(0, 0)] * 6
