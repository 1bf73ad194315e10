"""Loading into the declared schema: refusals, defaults and repeated loads, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from rollcall.operators import loading, quality
from rollcall.plans import jobs
from rollcall.sources.schemas import EVENT_LOG, SCHEMAS
from tests.fixtures import SCHOOL, STUDENT, T0, dims

AT = "2026-10-05 00:00:00"


def tables(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    device = lambda i, code, school=SCHOOL, kind="hybrid": (i, school, code, "x", kind, None, None, None, None, None, True, T0, T0)
    token = lambda i, device, used=None: (i, device, "t" + i, T0, T0, None, used)
    card = lambda i, value, person=STUDENT: (i, SCHOOL, person, "student", "rfid", value, True, T0, None)
    event = lambda i, device, lesson=None: (i, SCHOOL, device, lesson, STUDENT, "student", "rfid", "check_in", True, None, "{}", T0,
                                            T0.date())
    lesson = lambda i, day: (i, SCHOOL, "c", "Art", "t", day, "07:00:00", "08:00:00", True, T0)
    own = dims(spark)
    return {n: spark.createDataFrame([], SCHEMAS[n]) for n in quality.CHECKED_TABLES} | {
        "schools_ref": own["schools_ref"], "people_ref": own["people_ref"],
        "schedules_ref": make("schedules_ref", [lesson("l1", 1), lesson("l2", 8)]),
        # d0 breaks a rule, so d2 is the first of its code; d3 comes later; d4 has no school
        "devices": make("devices", [device("d0", "A", kind="toaster"), device("d2", "A"), device("d3", "A"), device("d4", "B", "none")]),
        "credentials": make("credentials", [card("c1", "h"), card("c2", "h"), card("c3", None), card("c4", None), card("c5", "i", "gone")]),
        "qr_tokens": make("qr_tokens", [token("q1", "d2", 1), token("q2", "d3"), token("q3", "d2", 2), token("q4", "d2", 9)]),
        "attendance_events": spark.createDataFrame([event(1, "d2", "l1"), event(2, "d3"), event(3, None, "l2"), event(4, None)], EVENT_LOG)}


WANT = {("schedules_ref", "l2", "constraint"), ("devices", "d0", "constraint"), ("devices", "d3", "duplicate"),
        ("devices", "d4", "reference"), ("credentials", "c2", "duplicate"), ("credentials", "c5", "reference"),
        ("attendance_events", "2", "reference"), ("attendance_events", "3", "reference"), ("qr_tokens", "q2", "reference"),
        ("qr_tokens", "q3", "reference"), ("qr_tokens", "q4", "reference")}


def test_refusals_cause_others_and_loading_again_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "db")
    for _ in range(2):
        assert {tuple(r) for r in jobs.load_tables(spark, tables(spark), out, AT).collect()} == WANT
        assert {r.id for r in spark.read.parquet(f"{out}/attendance_events.parquet").collect()} == {1, 4}
        assert [r.id for r in spark.read.parquet(f"{out}/devices.parquet").collect()] == ["d2"]
        held = spark.read.parquet(f"{out}/quarantine/devices.parquet").collect()
        assert {(r.id, r.device_code, r.refusal) for r in held} == {
            ("d0", "A", "constraint"), ("d3", "A", "duplicate"), ("d4", "B", "reference")}


def test_missing_columns_take_their_defaults(spark):
    rows = spark.createDataFrame([("s1", "A", Decimal("1.5"), Decimal("2"))], "school_id string, name string, latitude decimal(3,1), "
                                 "longitude decimal(3,1)")
    now = dt.datetime.fromisoformat(AT)
    got = loading.declared(rows, "schools_ref", AT)
    assert tuple(got.first()) == ("s1", "A", Decimal("1.5000000"), Decimal("2.0000000"), 150, True, now)
    assert [f.dataType for f in got.schema] == [f.dataType for f in SCHEMAS["schools_ref"]]
    day = spark.createDataFrame([("s1", "p", "student", T0.date())], "school_id string, person_id string, person_type string, date date")
    row = loading.declared(day, "attendance_daily", AT).first()
    assert (row.status, row.total_events, row.has_anomaly, row.first_check_in, row.updated_at) == ("Hadir", 0, False, None, now)
    assert len(row.id) == 32


def test_references_are_found_in_one_pass(spark):
    rows = tables(spark)
    found = quality.foreign_key_check({k: v for k, v in rows.items() if k != "attendance_events"}, rows["attendance_events"])
    assert {tuple(r) for r in found.collect()} == {
        ("devices", "d4", "school_id", "none"), ("credentials", "c5", "person_id,person_type", "gone|student"),
        ("qr_tokens", "q4", "used_by_event_id", "9")}


def test_erasing_a_school_takes_what_belongs_to_it(spark):
    rows = tables(spark)
    closed = ("closed", "Closed", Decimal(0), Decimal(0), 150, False, T0)
    rows["schools_ref"] = rows["schools_ref"].union(spark.createDataFrame([closed], SCHEMAS["schools_ref"]))
    device = ("dx", "closed", "X", "x", "hybrid", None, None, None, None, None, True, T0, T0)
    rows["devices"] = rows["devices"].union(spark.createDataFrame([device], SCHEMAS["devices"]))
    rows["qr_tokens"] = rows["qr_tokens"].union(spark.createDataFrame([("qx", "dx", "t", T0, T0, None, None)], SCHEMAS["qr_tokens"]))
    event = lambda i, school: (i, school, "dx", None, STUDENT, "student", "rfid", "check_in", True, None, "{}", T0, T0.date())
    events = rows.pop("attendance_events").union(spark.createDataFrame([event(8, SCHOOL), event(9, "closed")], EVENT_LOG))
    fates = quality.delete_cascade(rows, events)
    counts = {r.table_name: (r.removed, r.nulled, r.remaining) for r in quality.cascade_counts(fates).collect()}
    assert (counts["schools_ref"], counts["devices"], counts["qr_tokens"], counts["attendance_events"]) == (
        (1, 0, 1), (1, 0, 4), (1, 0, 4), (1, 1, 5))
    kept = {r.id: r.device_id for r in fates["attendance_events"][0].collect()}
    assert kept == {1: "d2", 2: "d3", 3: None, 4: None, 8: None}
