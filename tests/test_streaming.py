"""Event streams on small hand-made feeds: order, lateness, restarts and odd dates."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from supplylake.sources import lake
from supplylake.sources.feeds import PRESS_TELEMETRY_SCHEMA, SHIPMENT_EVENT_SCHEMA
from supplylake.streaming import alerts, events, telemetry
from supplylake.streaming.batches import end_feed, read_batches, run_batches


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour, minute, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def event(event_id, shipment, ts, status, received):
    return (event_id, shipment, ts, status, None, None, received)


@pytest.fixture
def run_events(spark, tmp_path):
    """Land each list of events as a file, restart the stream after each and return the folder it works in."""

    def run(grouped, step, *files, ended=False):
        for rows in files:
            df = spark.createDataFrame(rows, SHIPMENT_EVENT_SCHEMA)
            df.coalesce(1).write.mode("append").option("timestampFormat", lake.JSON_TIMESTAMP_FORMAT).json(f"{tmp_path}/landing")
            run_batches(grouped(events.read_event_stream(spark, f"{tmp_path}/landing")), f"{tmp_path}/run", step)
        if ended:
            end_feed(grouped(events.read_event_stream(spark, f"{tmp_path}/landing")), f"{tmp_path}/run", step)
        return f"{tmp_path}/run"

    return run


def naive(time: dt.datetime) -> dt.datetime:
    return time.astimezone().replace(tzinfo=None)


def utc_hour(time: dt.datetime) -> int:
    return time.astimezone(dt.timezone.utc).hour


def test_a_shipment_keeps_one_state_whatever_the_order(spark, run_events):
    folder = run_events(
        events.shipment_changes,
        events.store_shipments,
        [event("e1", "S1", at(0), "in_transit ", at(0)), event("x1", "S2", at(0), "AT_HUB", at(0))],
        [event("e3", "S1", at(22), "DELAYED", at(22))],  # back after 22 days
        [event("e2", "S1", at(1), "DELIVERED", at(1)), event("e1", "S1", at(0), "IN_TRANSIT", at(2))],  # out of order
        [event("e1", "S1", at(0), "IN_TRANSIT", at(2))],  # nothing new
    )
    rows = {r.shipment_id: tuple(r)[1:] for r in events.shipment_states(spark, folder).collect()}
    assert rows == {"S1": ("DELAYED", naive(at(22)), naive(at(1)), 3), "S2": ("AT_HUB", naive(at(0)), None, 1)}
    written = read_batches(spark, folder, "states", events.SHIPMENT_STATES).groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in written} == {0: 2, 1: 1, 2: 1}  # a batch writes what it changed


def test_states_after_each_file(spark, run_events):
    folder = run_events(
        events.file_changes,
        events.store_file_changes,
        [event("e2", "S1", at(0, 2), "AT_HUB", at(0, 2)), event("e1", "S1", at(0, 1), "DELIVERED", at(0, 2, 1))],
        [event("e2", "S1", at(0, 2), "AT_HUB", at(0, 2, 1))],  # a repeat in the same file, after a restart
        [event("e1", "S1", at(0, 1), "DELIVERED", at(0, 5)), event("e3", "S1", at(0, 4), " delayed", at(0, 6))],
    )
    found = events.states_after_files(spark, folder).orderBy("file_ts").collect()
    hub, late = ("AT_HUB", naive(at(0, 2))), ("DELAYED", naive(at(0, 4)))
    assert [tuple(r) for r in found] == [
        (naive(at(0, 2)), "S1", *hub, None, 1),
        (naive(at(0, 2, 1)), "S1", *hub, naive(at(0, 1)), 2),
        (naive(at(0, 5)), "S1", *hub, naive(at(0, 1)), 2),
        (naive(at(0, 6)), "S1", *late, naive(at(0, 1)), 3),
    ]


def test_missing_values_count_in_file_states_and_each_event_is_stored_once_per_file(spark, run_events):
    folder = run_events(
        events.file_changes,
        events.store_file_changes,
        [event(None, "S1", at(0, 1), None, at(0, 2)), event(None, "S1", at(0, 1), None, at(0, 2)), event("e1", None, None, "DELIVERED", at(0, 2))],
        [event(None, "S1", at(0), "delivered", at(0, 3)), event("e1", "S1", None, "AT_HUB", at(0, 3)), event("e1", "S1", at(0, 2), "", at(0, 4))],
        [event("e1", None, at(0, 1), "AT_HUB", at(0, 1)), event("e2", None, at(0, 1), "AT_HUB", at(0, 1))],  # an earlier file that comes late
        [event("e2", None, at(0, 1), "AT_HUB", at(0, 1))],  # nothing new
    )
    found = {(r.shipment_id, utc_hour(r.file_ts)): tuple(r)[2:] for r in events.states_after_files(spark, folder).collect()}
    assert found == {
        ("S1", 2): (None, naive(at(0, 1)), None, 1),
        ("S1", 3): (None, naive(at(0, 1)), naive(at(0)), 2),
        ("S1", 4): (None, naive(at(0, 2)), naive(at(0)), 2),
        (None, 1): ("AT_HUB", naive(at(0, 1)), None, 1),
        (None, 2): ("AT_HUB", naive(at(0, 1)), None, 2),
    }
    assert read_batches(spark, folder, "file_changes", "shipment_id string").groupBy("batch").count().orderBy("batch").collect() == [(0, 2), (1, 3), (2, 2)]
    assert not list(Path(folder).glob("arrived/*"))  # the rows went straight to their table


def test_dedupe_keeps_on_time_events_after_one_dated_far_ahead(spark, run_events):
    folder = run_events(
        events.seen_events,
        events.store_first_copies,
        [event("ahead", "S1", at(40), "AT_HUB", at(0)), event("a", "S1", at(0), "AT_HUB", at(0, 1))],
        [event("b", "S1", at(1), "AT_HUB", at(1, 1)), event("a", "S1", at(0), "AT_HUB", at(0, 2))],
        [event("late", "S1", at(1), "AT_HUB", at(1, 7)), event("c", "S1", at(2), "AT_HUB", at(2, 6))],
        ended=True,
    )
    assert sorted(r.event_id for r in events.deduped_events(spark, folder).collect()) == ["a", "ahead", "b", "c"]


def test_of_equally_early_copies_the_latest_event_wins(spark, run_events):
    folder = run_events(
        events.seen_events,
        events.store_first_copies,
        [event("a", "S9", at(0), "AT_HUB", at(0, 3)), event("a", "S1", at(0, 1), "AT_HUB", at(0, 3)), event("b", "S1", at(0), "AT_HUB", at(0, 3))],
        [event("b", "S0", at(0, 2), "AT_HUB", at(0, 3)), event("b", "S0", at(0, 3), "AT_HUB", at(0, 4))],  # the tie spans a restart
        ended=True,
    )
    found = {r.event_id: (r.shipment_id, r.event_ts, r.received_ts) for r in events.deduped_events(spark, folder).collect()}
    assert found == {"a": ("S1", naive(at(0, 1)), naive(at(0, 3))), "b": ("S0", naive(at(0, 2)), naive(at(0, 3)))}


def test_each_window_is_stored_by_the_batch_that_closes_it(spark, run_events):
    carriers = spark.createDataFrame([("S1", "ACME")], "shipment_id string, carrier string")
    files = [
        [event("a", "S1", at(0, 0, 5), "AT_HUB", at(0, 1)), event("b", "S2", at(0, 3), "AT_HUB", at(0, 3))],
        [event("c", "S1", at(0, 0, 50), "at_hub", at(0, 6)), event("d", "S1", at(0, 7), "AT_HUB", at(0, 7))],
        [event("e", "S1", at(0, 9), "AT_HUB", at(0, 10))],
    ]
    folder = run_events(events.seen_events, events.count_status_windows(carriers), *files)
    closed = lambda: sorted((r.batch, r.window_start.astimezone(dt.timezone.utc).hour, r.carrier, r.events)
                            for r in read_batches(spark, folder, "closed_windows", events.WINDOW_COUNTS).collect())
    assert closed() == [(1, 0, "ACME", 2), (2, 3, None, 1)]
    run_events(events.seen_events, events.count_status_windows(carriers), ended=True)
    assert closed() == [(1, 0, "ACME", 2), (2, 3, None, 1), (3, 7, "ACME", 1), (3, 9, "ACME", 1)]


def test_missing_values_are_counted_in_windows_and_carriers_are_read_once_per_batch(spark, run_events):
    reads = spark.sparkContext.accumulator(0)
    row = spark.sparkContext.parallelize([("S1", "ACME")], 1).map(lambda row: reads.add(1) or row)
    carriers = spark.createDataFrame(row, "shipment_id string, carrier string")
    files = [
        [event(None, "S1", at(0), "AT_HUB", at(0, 1)), event(None, None, at(0, 0, 30), None, at(0, 1)), event("a", None, at(0), None, at(0, 1))],
        [event(None, "S1", at(0, 0, 40), "AT_HUB", at(0, 1)), event("a", "S1", at(0), "AT_HUB", at(0, 1)), event("x", "S1", None, "AT_HUB", at(0, 1))],
        [event("b", "S1", at(0, 2), " at_hub", at(0, 3)), event("b", "S1", at(0, 2), "AT_HUB", at(0, 3)), event(None, "S1", at(0, 2), "AT_HUB", at(0, 3))],
        [event("b", "S2", at(0, 2, 5), "", at(0, 4)), event("c", "S2", at(0, 2, 5), "", at(0, 4))],
        [event("late", "S1", at(0), "AT_HUB", at(0, 9))],
    ]
    folder = run_events(events.seen_events, events.count_status_windows(carriers), *files, ended=True)
    found = {(utc_hour(r.window_start), r.carrier, r.status): r.events for r in events.status_windows(spark, folder).collect()}
    assert found == {(0, "ACME", "AT_HUB"): 1, (0, None, None): 1, (2, "ACME", "AT_HUB"): 1, (2, None, None): 1}
    assert reads.value <= 1 + len(files)


def bad(ts, received, press="P1", plant="PLT-001", temperature=99.0):
    return (ts, plant, press, temperature, 0.5, received)


@pytest.fixture
def run_readings(spark, tmp_path):
    """Land each list of readings as a file and restart the stream after each."""

    def run(step, files):
        order = ["ts", "plant_id", "press_id", "temperature_c", "vibration_mm_s", "received_ts"]
        for rows in files:
            df = spark.createDataFrame([dict(zip(order, row)) for row in rows], PRESS_TELEMETRY_SCHEMA)
            df.write.mode("append").parquet(f"{tmp_path}/landing")
            run_batches(telemetry.read_telemetry_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/run", step)
        return f"{tmp_path}/run"

    return run


def test_a_future_reading_hides_no_alert_and_each_is_stored_once(spark, run_readings):
    files = [
        [bad(at(40), at(0)), bad(at(0, 1), at(0, 1))],
        [bad(at(0, 2), at(0, 2)), bad(at(0, 2), at(0, 3)), bad(at(0, 3), at(0, 3)), bad(at(0, 1, 30), at(0, 4))],
        [bad(at(0, 3), at(0, 5), plant="PLT-009", temperature=80.0)],  # a normal copy names a greater plant
        [bad(at(0, 6), at(0, 6), "P2", temperature=80.0)],
        [bad(at(1), at(1), "P2", temperature=80.0)],
    ]
    folder = run_readings(telemetry.count_alerts(), files)
    found = read_batches(spark, folder, "alerts", telemetry.ALERTS).orderBy("window_start").collect()
    hour = lambda time: time.astimezone(dt.timezone.utc).hour
    assert [(a.batch, a.press_id, a.plant_id, hour(a.window_start), a.anomalies) for a in found] == [(3, "P1", "PLT-009", 1, 3)]


def test_press_alerts_go_out_at_once_and_failed_deliveries_are_repeated(spark, run_readings, tmp_path):
    take, calls = alerts.folder_receiver(f"{tmp_path}/receiver"), []

    def receiver(rows, delivery):
        calls.append(delivery)
        if len(calls) > 1:  # the first call fails before the alerts were taken, the second after that
            take(rows, delivery)
        if len(calls) < 3:
            raise ConnectionError("made up for the test")

    files = [
        [bad(at(0, 1), at(0, 1)), bad(at(0, 1), at(0, 2)), bad(at(0, 2), at(0, 2))],
        [bad(at(0, 2, 30), at(0, 2, 31)), bad(at(0, 2, 30), at(0, 2, 32)), bad(at(0, 0, 10), at(0, 2, 33))],
        [bad(at(0, 2, 40), at(0, 2, 50))],
        [bad(at(0, 4, 10), at(0, 4, 11))],
    ]
    run_readings(alerts.press_alerts(receiver, wait_seconds=0), files)
    got = spark.read.option("timestampFormat", lake.JSON_TIMESTAMP_FORMAT).schema("subject_id string, window_start timestamp, raised_ts timestamp").json(f"{tmp_path}/receiver/*")
    assert sorted((r.window_start, r.raised_ts) for r in got.collect()) == [
        (naive(at(0, 0)), naive(at(0, 2, 31))), (naive(at(0, 1)), naive(at(0, 2, 31))), (naive(at(0, 2)), naive(at(0, 2, 50)))
    ]
    assert calls == ["PRESS_ANOMALY-1"] * 3 + ["PRESS_ANOMALY-2"]
