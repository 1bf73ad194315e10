"""Device keys, presence tickets, export answers, late uploads and the day close on rows made up for the tests."""

import datetime as dt
import json

from rollcall.operators import keys
from rollcall.plans import jobs
from rollcall.sources.schemas import SCHEMAS
from tests.fixtures import CARD, GATE_KEY, SCHOOL, STUDENT, T0, dims, scan, utc


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-02 {text}")


def test_key_in_force_is_the_latest_registered_and_not_revoked(spark):
    rows = [("k1", "d1", "p", "ed25519", False, at("07:00:00"), at("09:00:00")),
            ("k2", "d1", "p", "ed25519", True, at("08:00:00"), at("10:00:00"))]
    events = [(1, "d1", at("06:59:59")), (2, "d1", at("07:00:00")), (3, "d1", at("08:30:00")), (4, "d1", at("10:00:00")),
              (5, "d2", at("08:00:00")), (6, None, at("08:00:00"))]
    found = keys.device_key_asof(spark.createDataFrame(events, "id long, device_id string, recorded_at timestamp_ntz"),
                                 spark.createDataFrame(rows, SCHEMAS["device_keys"]))
    assert {r.id: (r.key_id, r.key_status) for r in found.collect()} == {
        1: (None, "no_valid_key"), 2: ("k1", "key_found"), 3: ("k2", "key_found"), 4: (None, "no_valid_key"),
        5: (None, "unsigned"), 6: (None, "unsigned")}


def test_a_ticket_is_good_once(spark):
    start, end = at("07:00:00"), at("07:01:00")
    ticket = lambda i, nonce, issued=start, expires=end, used=None, school=SCHOOL, active=True: (
        i, "v1", school, active, nonce, issued, expires, used)
    tickets = [ticket(1, "a"), ticket(2, "a"), ticket(3, "a"), ticket(4, "b"), ticket(5, "c", used=start),
               ticket(6, "x", None, None), ticket(7, "d", school="other"), ticket(8, "e", active=False), ticket(9, "f")]
    times = {1: "07:00:30", 2: "07:00:00", 3: "07:01:01", 4: "06:59:59"}
    checkins = [(i, SCHOOL, at(times.get(i, "07:00:10")), "rejected" if i == 9 else "accepted") for i in range(1, 10)]
    tickets = spark.createDataFrame(tickets, SCHEMAS["presented_tickets"])
    verdicts = keys.presence_ticket_redeem(tickets, spark.createDataFrame(
        checkins, "request_id long, school_id string, recorded_at timestamp_ntz, status string"))
    assert {r.request_id: r.verdict for r in verdicts.collect()} == {
        1: "replayed", 2: "redeemed", 3: "expired", 4: "not_yet_valid", 5: "replayed", 6: "unknown", 7: "unknown",
        8: "unknown", 9: "checkin_rejected"}
    spent = {r.nonce: (r.used_at, r.used_by_event_id) for r in keys.spend_tickets(tickets, verdicts).collect()}
    assert spent == {"a": (start, 2), "b": (None, None), "c": (start, None), "d": (None, None), "e": (None, None),
                     "f": (None, None)}


def school(spark, root):
    """Two school days: on the first an offline gate sends the arrival of 06:50 only at 07:40."""
    sent_late = json.dumps({"method": "rfid", "event_type": "check_in", "credential_value": CARD,
                            "client_timestamp": "2026-03-02T06:50:00+07:00"})
    scans = [scan(1, "2026-03-02 07:40:00", GATE_KEY, body=sent_late), scan(2, "2026-03-03 07:10:00"),
             scan(2, "2026-03-03 07:10:00"), scan(3, "2026-03-03 12:00:00", event="check_out")]
    changes = [("r1", "attendance_daily", f"{SCHOOL}|{STUDENT}|student|2026-03-03", "u", "bus", "{}",
                '{"status": "Hadir"}', "approved", "u2", T0, T0)]
    tables = dims(spark) | {
        "device_requests": spark.createDataFrame(scans, SCHEMAS["device_requests"]),
        "teacher_requests": spark.createDataFrame(
            [(9, utc("2026-03-02 07:00:00"), None, None, "198.51.100.7", "{}")], SCHEMAS["teacher_requests"]),
        "attendance_correction_log": spark.createDataFrame(changes, SCHEMAS["attendance_correction_log"])}
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_day_close_and_late_uploads(spark, tmp_path):
    root, out = school(spark, tmp_path / "in"), str(tmp_path / "out")
    found = jobs.buffered_scan_corrections(spark, root).collect()
    assert [tuple(r) for r in found] == [
        (f"{SCHOOL}|{STUDENT}|student|2026-03-02", "07:40:00", "06:50:00", "Terlambat", "Hadir")]

    want = {dt.date(2026, 3, 2): (1, 2, 0, 1, 0, 0, 1, 0, 0, 2), dt.date(2026, 3, 3): (2, 2, 1, 0, 0, 0, 1, 0, 1, 2)}
    for _ in range(2):
        assert {r.date: tuple(r)[2:] for r in jobs.close_school_days(spark, root, out).collect()} == want
        assert spark.read.parquet(f"{out}/events").count() == 3
        assert spark.read.parquet(f"{out}/exported").count() == 4
