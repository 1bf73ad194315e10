"""The incremental event-log writer equals a full rebuild, whatever the batch split and order."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rollcall.operators import checkin, rollup
from rollcall.sources import eventlog
from rollcall.sources.schemas import EVENT_LOG_COLUMNS, SCHEMAS
from rollcall.streaming.incremental import EventLogWriter, daily_hook, replace_dates
from rollcall.streaming.streams import UNION_SCHEMA, read_derived
from tests.fixtures import CARD, dims, scan


def write_dims(spark, root):
    for name, df in dims(spark).items():
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def full(spark, root, rows):
    d = dims(spark)
    v = checkin.device_checkin(spark.createDataFrame(rows, SCHEMAS["device_requests"]), d["devices"],
                               d["credentials"], d["people_ref"], d["schedules_ref"])
    return sorted(tuple(r) for r in checkin.device_events(v).select(*EVENT_LOG_COLUMNS).collect())


def test_late_row_reflags_stored_scan_and_replay_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="rollcall-test-dims-")
    write_dims(spark, root)
    log = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")
    rows = [scan(1, "2026-07-20 09:00:00"), scan(3, "2026-07-20 09:00:06"), scan(4, "2026-07-20 23:59:58"),
            scan(2, "2026-07-20 09:00:03"), scan(5, "2026-07-21 00:00:01"), scan(5, "2026-07-21 00:00:01")]
    w = EventLogWriter(root, log)
    req = lambda part: spark.createDataFrame(part, SCHEMAS["device_requests"])
    w.apply(spark, req(rows[:3]), None, 0)
    w.apply(spark, req(rows[3:]), None, 1)
    w.apply(spark, req(rows[3:]), None, 2)
    got = sorted(tuple(r) for r in eventlog.read_event_log(spark, log).select(*EVENT_LOG_COLUMNS).collect())
    assert got == full(spark, root, rows)
    flags = {r[0]: r[9] for r in got}
    assert flags[3] == "duplicate_scan_within_5s" and flags[5] == "duplicate_scan_within_5s"
    assert flags[1] is None


def test_append_events_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")
    root = tempfile.mkdtemp(prefix="rollcall-test-dims-")
    write_dims(spark, root)
    d = dims(spark)
    v = checkin.device_checkin(spark.createDataFrame([scan(1, "2026-07-20 09:00:00")], SCHEMAS["device_requests"]),
                               d["devices"], d["credentials"], d["people_ref"], d["schedules_ref"])
    ev = checkin.device_events(v)
    eventlog.append_events(spark, ev, path)
    eventlog.append_events(spark, ev, path)
    assert eventlog.read_event_log(spark, path).count() == 1
    payload = eventlog.read_event_log(spark, path).first().raw_payload
    assert CARD not in payload and "credential_value" not in payload


def test_flags_after_midnight_and_a_batch_that_dies_before_its_hook(spark):
    root = tempfile.mkdtemp(prefix="rollcall-test-dims-")
    write_dims(spark, root)
    log = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")
    rows = [scan(1, "2026-07-20 23:59:59"), scan(2, "2026-07-21 00:00:01"), scan(3, "2026-07-22 09:00:00")]
    seen = []

    def hook(spark, dates):
        seen.append([str(d) for d in dates])
        if len(seen) == 2:
            raise RuntimeError("lost")

    w = EventLogWriter(root, log, [hook])
    req = lambda part: spark.createDataFrame(part, SCHEMAS["device_requests"])
    w.apply(spark, req(rows[:2]), None, 0)
    try:
        w.apply(spark, req(rows[2:]), None, 1)
    except RuntimeError:
        w.apply(spark, req(rows[2:]), None, 1)
    got = sorted(tuple(r) for r in eventlog.read_event_log(spark, log).select(*EVENT_LOG_COLUMNS).collect())
    assert got == full(spark, root, rows) and {r[0]: r[9] for r in got}[2] == "duplicate_scan_within_5s"
    assert len(seen) == 3 and "2026-07-22" in seen[2]


def test_daily_rows_merge_from_sums_of_log_files(spark):
    root, out = (tempfile.mkdtemp(prefix="rollcall-test-sums-") for _ in range(2))
    write_dims(spark, root)
    log, daily, sums = (os.path.join(out, name) for name in ("events", "daily", "sums"))
    rows = [scan(1, "2026-07-20 09:00:00"), scan(2, "2026-07-20 12:00:00", event="check_out"),
            scan(3, "2026-07-20 06:50:00"), scan(4, "2026-07-21 08:00:00"),
            scan(5, "2026-07-20 15:30:00", event="check_out"), scan(6, "2026-07-20 08:59:58")]
    deaths = []

    def dies_once(spark, dates):
        if deaths:
            raise RuntimeError(deaths.pop())

    writer = EventLogWriter(root, log, [dies_once, daily_hook(log, daily, sums)])

    def files():
        return {(r[0], r[1]) for r in spark.read.parquet(sums).select("date", "source").distinct().collect()}

    def run(part, number):
        writer.apply(spark, spark.createDataFrame(part, SCHEMAS["device_requests"]), None, number)
        want = rollup.attendance_daily(eventlog.read_event_log(spark, log))
        got = read_derived(spark, daily).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        return {str(r.date): r for r in got.collect()}

    run(rows[:2], 1)
    first = files()
    day = run(rows[2:4], 2)["2026-07-20"]
    assert (day.first_check_in, day.last_check_out, day.total_events) == ("06:50:00", "12:00:00", 3)
    assert first < files()  # sums of earlier files stay
    assert run(rows[2:4], 2)["2026-07-20"].total_events == 3
    deaths.append("lost after the log was written")
    try:
        run(rows[4:5], 3)
    except RuntimeError:
        assert run(rows[4:5], 3)["2026-07-20"].last_check_out == "15:30:00"
    assert not deaths
    # two seconds before a stored scan: that one becomes a repeat, and the day's log files are replaced
    day = run(rows[5:], 4)["2026-07-20"]
    assert day.has_anomaly and day.total_events == 5
    assert not first & files()


def test_a_stream_of_device_scans_needs_no_tables_of_the_teacher_route(spark):
    root = tempfile.mkdtemp(prefix="rollcall-test-dims-")
    for name in ("devices", "credentials", "people_ref", "schedules_ref"):
        dims(spark)[name].write.parquet(os.path.join(root, f"{name}.parquet"))
    log = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")
    writer = EventLogWriter(root, log, channels=("device",))
    for number, row in enumerate([scan(1, "2026-07-20 09:00:00"), scan(2, "2026-07-20 09:00:03")]):
        request, at, key, body = row
        writer(spark.createDataFrame([("device", request, at, key, None, None, None, body)], UNION_SCHEMA), number)
    assert {r.id: r.flagged_reason for r in eventlog.read_event_log(spark, log).collect()} == {
        1: None, 2: "duplicate_scan_within_5s"}


def test_replaced_dates_lose_rows_that_are_no_longer_there(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-dates-"), "table")
    days = [dt.date(2026, 7, d) for d in (20, 21, 22)]
    rows = lambda *found: spark.createDataFrame(found, "n int, date date")
    replace_dates(spark, rows((1, days[0]), (2, days[1]), (3, days[2])), days, out)
    replace_dates(spark, rows((4, days[0])), days[:2], out)
    assert sorted(map(tuple, read_derived(spark, out).collect())) == [(3, days[2]), (4, days[0])]
    replace_dates(spark, rows((4, days[0])).limit(0), days[:1], out)
    assert [tuple(r) for r in read_derived(spark, out).collect()] == [(3, days[2])]
