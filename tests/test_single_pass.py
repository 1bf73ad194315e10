"""Jobs judge the request logs once, and streams read many small files in one batch."""

import datetime as dt
import os
import tempfile

import pytest

from rollcall.operators import checkin, reports, rollup
from rollcall.plans import base, jobs
from rollcall.sources import eventlog
from rollcall.sources.schemas import SCHEMAS
from rollcall.streaming import streams
from rollcall.streaming.incremental import EventLogWriter
from tests.fixtures import GATE_KEY, dims, scan


@pytest.fixture(scope="module")
def root(spark):
    path = tempfile.mkdtemp(prefix="rollcall-test-root-")
    made_up = {"device_requests": [scan(1, "2026-08-03 06:50:00"), scan(2, "2026-08-04 07:10:00")]}
    tables = dims(spark) | {n: spark.createDataFrame(made_up.get(n, []), SCHEMAS[n]) for n in (
        "device_requests", "teacher_requests", "attendance_correction_log")}
    for name, df in tables.items():
        df.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def sources(df):
    return {os.path.basename(os.path.dirname(f)) for f in df.inputFiles()}


@pytest.mark.parametrize("job", [
    base.late, base.filled_daily, jobs.event_audit, jobs.attendance_streaks, jobs.monthly_person_report,
    jobs.teaching_attendance, jobs.buddy_scan_pairs])
def test_reports_read_a_written_log_instead_of_judging_requests_again(spark, root, job):
    assert "device_requests.parquet" not in sources(job(spark, root))


def test_repeat_flags_read_scans_once_and_see_the_day_before(spark):
    rows = [(1, "2026-08-03 23:59:54"), (2, "2026-08-03 23:59:58"), (3, "2026-08-04 00:00:02"), (4, "2026-08-04 00:00:07"),
            (5, None)]
    scans = spark.createDataFrame(
        [(i, t and dt.datetime.fromisoformat(t), "p", "student", "rfid") for i, t in rows],
        "request_id long, recorded_at timestamp_ntz, person_id string, person_type string, method string")
    flagged = checkin.flag_repeat_scans(scans)
    assert {r.request_id: r.is_repeat for r in flagged.collect()} == {1: False, 2: True, 3: True, 4: False, 5: False}
    assert flagged._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_many_small_files_are_one_batch(spark, root):
    folder = tempfile.mkdtemp(prefix="rollcall-test-stream-")
    beats = [(i, dt.datetime(2026, 8, 3, 1, i, tzinfo=dt.timezone.utc), GATE_KEY) for i in range(4)]
    for row in beats:
        spark.createDataFrame([row], "request_id long, received_at timestamp, device_key string").coalesce(1).write.mode(
            "append").parquet(os.path.join(folder, "beats"))
    out, progress = os.path.join(folder, "last_seen"), os.path.join(folder, "progress")
    streams.stream_heartbeat(spark, os.path.join(folder, "beats"), root, out, progress)
    assert [r.heartbeats for r in spark.read.parquet(out).collect()] == [4]
    assert [f for f in os.listdir(os.path.join(progress, "commits")) if f.isdigit()] == ["0"]


def test_a_new_log_is_written_without_looking_at_its_dates_first(spark, root, monkeypatch):
    looked = []
    dates = eventlog.touched_dates
    monkeypatch.setattr(eventlog, "touched_dates", lambda df, *a: looked.append(sources(df)) or dates(df, *a))
    path = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")
    assert eventlog.append_events(spark, base.event_log(spark, root, with_payload=True), path) == 2
    assert not any("device_requests.parquet" in names for names in looked)


def test_the_log_leaves_out_rejected_requests_before_rows_move(spark, root):
    log = base.device_event_log(spark, root)
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "Union" not in plan
    rows = [scan(1, "2026-08-03 06:50:00"), scan(2, "2026-08-03 06:50:03"), scan(1, "2026-08-03 06:50:00"),
            scan(2, "2026-08-03 06:50:03"), scan(3, "2026-08-03 06:51:00", value="unknown card"),
            scan(4, "2026-08-03 06:52:00", method="face"), scan(5, "2026-08-03 06:53:00", key="unknown key")]
    d = dims(spark)
    found = checkin.device_log(spark.createDataFrame(rows, SCHEMAS["device_requests"]), d["devices"], d["credentials"],
                               d["people_ref"], d["schedules_ref"])
    assert sorted((r.id, r.flagged_reason) for r in found.collect()) == [(1, None), (2, checkin.DUPLICATE_REASON)]


def test_absences_are_filled_and_streaks_found_in_one_pass_over_daily_rows(spark):
    daily = spark.createDataFrame(
        [("s", "p", "student", dt.date(2026, 8, 3), "Hadir", "06:50:00", None, 1)],
        "school_id string, person_id string, person_type string, date date, status string, first_check_in string, "
        "last_check_out string, total_events int")
    calendar = spark.createDataFrame([("s", dt.date(2026, 8, 3)), ("s", dt.date(2026, 8, 4))], "school_id string, date date")
    expected = spark.createDataFrame([("s", "p", "student")], "school_id string, person_id string, person_type string")
    filled = rollup.absence_fill(daily, calendar, expected)
    assert sorted((r.date.day, r.status, r.total_events) for r in filled.collect()) == [(3, "Hadir", 1), (4, "Alpa", 0)]
    assert filled._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
    streaks = reports.attendance_streaks(filled, calendar)
    assert [tuple(r) for r in streaks.collect()] == [("s", "p", 1, dt.date(2026, 8, 3), 0)]
    assert streaks._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4


def test_micro_batches_use_adaptive_execution_and_keep_nothing_in_memory(spark, root, monkeypatch):
    batch = spark.createDataFrame([("device", *scan(1, "2026-08-03 06:50:00"))],
                                  "channel string, request_id long, received_at timestamp, device_key string, body string")
    batch = batch.selectExpr("*", "cast(null as struct<user_id: string, school_id: string, role: string, exp: bigint>) as claims",
                             "cast(null as string) as x_forwarded_for", "cast(null as string) as remote_addr")
    seen = []
    log = os.path.join(tempfile.mkdtemp(prefix="rollcall-test-log-"), "events")

    def hook(session, dates):
        seen.append((session.conf.get("spark.sql.adaptive.enabled"), session._jsc.getPersistentRDDs().size()))

    before = spark._jsc.getPersistentRDDs().size()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        EventLogWriter(root, log, [hook])(batch, 0)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert seen == [("true", before)] and eventlog.read_event_log(spark, log).count() == 1
