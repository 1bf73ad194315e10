"""The live view, late enrollments and kiosk tokens on small logs made up for the tests."""

import datetime as dt

from rollcall.operators import fraud
from rollcall.sources import eventlog
from rollcall.sources.schemas import EVENT_LOG, SCHEMAS
from rollcall.streaming import live


def event(i, at, person="p1", kind="check_in", school="s1"):
    at = dt.datetime.fromisoformat(f"2026-03-{at}")
    return (i, school, f"d{i}", None, person, "student", "rfid", kind, True, None, "{}", at, at.date())


def view(spark, path):
    return {(r.school_id, r.person_id): (str(r.date)[-2:], r.first_check_in, r.status, r.total_events, r.last_device_id, r.on_site)
            for r in live.read_live_day(spark, path).collect()}


def test_view_follows_the_latest_day_of_each_school(spark, tmp_path):
    log, path = str(tmp_path / "log"), str(tmp_path / "view")
    batches = [[event(1, "02 07:10:00"), event(2, "02 06:50:00", "p2"), event(3, "02 08:00:00", "p3", school="s2")],
               [event(4, "03 06:59:00", "p2"), event(5, "02 12:00:00", kind="check_out")],  # s1 has a new day
               [event(6, "03 06:00:00", "p2", "check_out"), event(7, "03 07:00:01"), event(8, "02 09:00:00", "p3", "check_out", "s2")]]
    want = [{("s1", "p1"): ("02", "07:10:00", "Terlambat", 1, "d1", True), ("s1", "p2"): ("02", "06:50:00", "Hadir", 1, "d2", True),
             ("s2", "p3"): ("02", "08:00:00", "Terlambat", 1, "d3", True)}]
    want.append({("s1", "p2"): ("03", "06:59:00", "Hadir", 1, "d4", True), ("s2", "p3"): want[0]["s2", "p3"]})
    want.append({("s1", "p2"): ("03", "06:59:00", "Hadir", 2, "d4", True), ("s1", "p1"): ("03", "07:00:01", "Terlambat", 1, "d7", True),
                 ("s2", "p3"): ("02", "08:00:00", "Terlambat", 2, "d8", False)})
    hook = live.LiveDay(log, path)
    assert live.read_live_day(spark, path) is None
    for rows, state in zip(batches, want):
        rows = spark.createDataFrame(rows, EVENT_LOG)
        for _ in range(2):  # a batch may be repeated after a restart
            eventlog.append_events(spark, rows, log)
            hook(spark, eventlog.touched_dates(rows))
            assert view(spark, path) == state
        hook = live.LiveDay(log, path)
    assert len(live.versions(spark, path)) == 6
    for _ in range(3):
        hook(spark, eventlog.touched_dates(rows))
    assert len(live.versions(spark, path)) == 8 and view(spark, path) == want[-1]


def test_a_kiosk_token_is_good_once(spark):
    at = lambda second: dt.datetime(2026, 3, 2, 7, 0, second)
    tokens = spark.createDataFrame([("t1", "d1", "A", at(10), at(30), None, None), ("t2", "d1", "B", at(10), at(30), at(0), None)],
                                   SCHEMAS["qr_tokens"])
    scans = [(1, "d1", "A", at(9)), (2, "d1", "A", at(30)), (3, "d1", "A", at(10)), (4, "d1", "A", at(31)), (5, "d1", "B", at(10)),
             (6, "d2", "A", at(10)), (7, "d1", "A", at(10))]
    verdicts = fraud.qr_token_redeem(spark.createDataFrame(
        scans, "request_id long, device_id string, credential_value string, recorded_at timestamp_ntz"), tokens)
    assert {r.request_id: r.verdict for r in verdicts.collect()} == {
        1: "not_yet_valid", 2: "replayed", 3: "redeemed", 4: "expired", 5: "replayed", 7: "replayed"}
    spent = {r.id: (r.used_at, r.used_by_event_id) for r in fraud.spend_tokens(tokens, verdicts).collect()}
    assert spent == {"t1": (at(10), 3), "t2": (at(0), None)}
