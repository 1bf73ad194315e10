import datetime as dt
import json

from pyspark.sql import functions as F

from rollcall.operators import checkin, rollup
from tests.fixtures import (CARD, CLASS, LAB_KEY, LESSON, SCHOOL, TEACHER, device_requests, dims, scan, sha, utc)
from rollcall.sources.schemas import SCHEMAS


def verdicts(spark, rows, **kw):
    d = dims(spark, **kw)
    out = checkin.device_checkin(device_requests(spark, rows), d["devices"], d["credentials"], d["people_ref"],
                                 d["schedules_ref"])
    return {r.request_id: r for r in out.collect()}


def test_gate_and_lab_scans(spark):
    v = verdicts(spark, [scan(1, "2026-07-20 09:00:00"), scan(2, "2026-07-20 09:30:00", key=LAB_KEY)])
    assert v[1].status == "accepted" and v[1].schedule_id is None
    assert v[2].status == "accepted" and v[2].schedule_id == LESSON
    assert str(v[1].recorded_at) == "2026-07-20 09:00:00"


def test_lesson_bounds_are_inclusive(spark):
    times = ["06:59:59", "07:00:00", "11:00:00", "11:00:01"]
    rows = [scan(i, f"2026-07-20 {t}", key=LAB_KEY, value=CARD) for i, t in enumerate(times)]
    # spread the scans over different days' worth of seconds is not needed: flags do not affect lessons
    v = verdicts(spark, rows)
    assert [v[i].schedule_id for i in range(4)] == [None, LESSON, LESSON, None]


def test_touching_lessons_take_the_smallest_id(spark):
    lessons = [(LESSON, SCHOOL, CLASS, "A", TEACHER, 1, "07:00:00", "11:00:00",
                True, None), ("lesson-zoology", SCHOOL, CLASS, "B", TEACHER, 1,
                              "11:00:00", "12:00:00", True, None)]
    lessons = [tuple(list(x[:9]) + [__import__("datetime").datetime(2026, 1, 1)]) for x in lessons]
    v = verdicts(spark, [scan(1, "2026-07-20 11:00:00", key=LAB_KEY)], lessons=lessons)
    assert v[1].schedule_id == LESSON


def test_duplicate_chain(spark):
    rows = [scan(i, f"2026-07-20 09:00:{s:02d}") for i, s in enumerate([0, 3, 6, 11])]
    v = verdicts(spark, rows)
    assert [v[i].status for i in range(4)] == ["accepted", "accepted_with_flag", "accepted_with_flag", "accepted"]
    assert v[1].reason == "duplicate_scan_within_5s"


def test_duplicate_key_ignores_device_and_event_type(spark):
    rows = [scan(1, "2026-07-20 09:00:00"), scan(2, "2026-07-20 09:00:02", key=LAB_KEY, event="check_out")]
    assert verdicts(spark, rows)[2].status == "accepted_with_flag"


def test_redelivered_copy_counts_once(spark):
    rows = [scan(1, "2026-07-20 09:00:00"), scan(1, "2026-07-20 09:00:00")]
    v = checkin.device_checkin(device_requests(spark, rows), *[dims(spark)[k] for k in
                               ("devices", "credentials", "people_ref", "schedules_ref")])
    assert v.count() == 1 and v.first().status == "accepted"


def test_rejections_in_order(spark):
    rows = [
        scan(1, "2026-07-20 09:00:00", key=None),
        scan(2, "2026-07-20 09:00:00", key="unknown", body="{broken"),
        scan(3, "2026-07-20 09:00:00", body="null"),
        scan(4, "2026-07-20 09:00:00", body=json.dumps({"method": "rfid", "event_type": "check_in",
                                                        "credential_value": 12345})),
        scan(5, "2026-07-20 09:00:00", method="fingerprint"),
        scan(6, "2026-07-20 09:00:00", event="enter"),
        scan(7, "2026-07-20 09:00:00", method="face", value=""),
        scan(8, "2026-07-20 09:00:00", value=""),
        scan(9, "2026-07-20 09:00:00", value=CARD.lower()),
        scan(10, "2026-07-20 09:00:00", method="qr"),
        scan(11, "2026-07-20 09:00:00", body=json.dumps({"METHOD": "rfid", "event_type": "check_in"})),
        scan(12, "2026-07-20 09:00:00", body=json.dumps({"method": "face", "event_type": "check_in",
                                                         "image_base64": "aGVsbG8="})),
    ]
    v = verdicts(spark, rows)
    assert [v[i].reason for i in range(1, 13)] == [
        "missing_device_key", "invalid_device_key", "invalid_body", "invalid_body", "invalid_method",
        "invalid_event_type", "missing_image", "missing_credential", "credential_not_found",
        "credential_not_found", "invalid_method", None]
    assert v[12].status == "processing"


def test_rejected_scan_is_not_a_previous_scan(spark):
    rows = [scan(1, "2026-07-20 09:00:00", event="enter"), scan(2, "2026-07-20 09:00:01")]
    v = verdicts(spark, rows)
    assert v[1].reason == "invalid_event_type" and v[2].status == "accepted"


def test_revoked_but_active_credential_is_accepted(spark):
    import datetime as dt
    creds = [("c1", SCHOOL, "22222222-2222-2222-2222-222222222222", "student", "rfid", sha(CARD), True,
              dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))]
    assert verdicts(spark, [scan(1, "2026-07-20 09:00:00")], credentials=creds)[1].status == "accepted"


def teacher_row(rid, local, lat, lng, xff=None, remote="1.2.3.4:80", exp_offset=3600):
    import datetime as dt
    t = utc(local)
    claims = (TEACHER, SCHOOL, "teacher", int(t.timestamp()) + exp_offset)
    body = json.dumps({"event_type": "check_in", "latitude": lat, "longitude": lng})
    return (rid, t, claims, xff, remote, body)


def teacher(spark, rows):
    d = dims(spark)
    req = spark.createDataFrame(rows, SCHEMAS["teacher_requests"])
    return {r.request_id: r for r in checkin.teacher_checkin(req, d["schools_ref"], d["school_networks"]).collect()}


def test_geofence_and_networks(spark):
    v = teacher(spark, [
        teacher_row(1, "2026-07-20 06:30:00", -6.8987, 107.6, xff=" 198.51.100.7 , 10.0.0.1"),
        teacher_row(2, "2026-07-20 06:30:00", -6.8986, 107.6),
        teacher_row(3, "2026-07-20 06:30:00", -6.8987, 107.6, xff="198.51.100.8"),
        teacher_row(4, "2026-07-20 06:30:00", -6.9, 107.6, exp_offset=-10),
    ])
    assert round(v[1].distance_m, 2) == 144.55 and v[1].gps_in_radius and v[1].status == "accepted"
    assert v[1].client_ip == "198.51.100.7" and v[1].network_recognized
    assert round(v[2].distance_m, 2) == 155.67
    assert v[2].reason == "gps_out_of_radius,ip_not_whitelisted" and v[2].status == "accepted_with_flag"
    assert v[3].reason == "ip_not_whitelisted"
    assert v[4].reason == "invalid_token" and v[4].status == "rejected"


def test_client_address_forms(spark):
    df = spark.createDataFrame([(None, "1.2.3.4:80"), (None, "[::1]:80"), (None, "::1"), ("", "5.6.7.8")],
                               "xff string, remote string")
    got = [r[0] for r in df.select(checkin.client_ip("xff", "remote")).collect()]
    assert got == ["1.2.3.4", "::1", "::1", "5.6.7.8"]


def test_missing_coordinates_count_as_zero(spark):
    d = dims(spark)
    t = utc("2026-07-20 06:30:00")
    row = (1, t, (TEACHER, SCHOOL, "admin", int(t.timestamp()) + 60), None, "198.51.100.7",
           json.dumps({"event_type": "check_out"}))
    req = spark.createDataFrame([row], SCHEMAS["teacher_requests"])
    r = checkin.teacher_checkin(req, d["schools_ref"], d["school_networks"]).first()
    assert r.reason == "gps_out_of_radius" and r.distance_m > 1e6


def test_daily_row(spark):
    d = dims(spark)
    v = checkin.device_checkin(device_requests(spark, [scan(1, "2026-07-20 07:00:01")]), d["devices"],
                               d["credentials"], d["people_ref"], d["schedules_ref"])
    daily = rollup.attendance_daily(checkin.device_events(v)).first()
    assert (daily.status, daily.first_check_in, daily.last_check_out, daily.primary_method,
            daily.total_events, daily.has_anomaly) == ("Hadir", "07:00:01", None, "rfid", 1, False)
    late = rollup.late_status(rollup.attendance_daily(checkin.device_events(v)),
                              rollup.attendance_period(checkin.device_events(v)), d["schedules_ref"]).first()
    assert late.status == "Terlambat"


def test_wrong_field_types_reject_only_their_row(spark):
    good = {"event_type": "check_in", "latitude": -6.9, "longitude": 107.6}
    d = dims(spark)
    t = utc("2026-07-20 06:30:00")
    claims = (TEACHER, SCHOOL, "teacher", int(t.timestamp()) + 60)
    bodies = [{**good, "latitude": "north"}, {**good, "accuracy_meters": "n/a"}, good]
    rows = [(i, t, claims, None, "198.51.100.7", json.dumps(b)) for i, b in enumerate(bodies)]
    req = spark.createDataFrame(rows, SCHEMAS["teacher_requests"])
    got = {r.request_id: r for r in checkin.teacher_checkin(req, d["schools_ref"], d["school_networks"]).collect()}
    assert got[0].reason == "invalid_body" and got[1].status == got[2].status == "accepted"


def test_nested_objects_dont_spoil_a_scan(spark):
    body = {"method": "rfid", "event_type": "check_in", "credential_value": CARD, "meta": {"a": "x", "method": 1}}
    v = verdicts(spark, [scan(1, "2026-07-20 09:00:00", body=json.dumps(body)),
                         scan(2, "2026-07-20 10:00:00", body=json.dumps({**body, "method": 1}))])
    assert v[1].status == "accepted" and v[2].reason == "invalid_body"


def test_face_scans_are_the_requests_left_processing(spark):
    face = lambda n, **kw: scan(n, "2026-07-20 09:00:00", body=json.dumps(
        {"method": "face", "event_type": "check_in", "image_base64": "made up"} | kw.pop("more", {})), **kw)
    rows = [face(1), face(1), face(2, key="no such key"), face(3, more={"image_base64": ""}), scan(4, "2026-07-20 09:00:00"),
            face(5, more={"event_type": "lunch"}), face(6, key=LAB_KEY)]
    found = checkin.face_scans(device_requests(spark, rows), dims(spark)["devices"]).collect()
    assert sorted(map(tuple, found)) == [(1, SCHOOL), (6, SCHOOL)]
    assert {n for n, v in verdicts(spark, rows).items() if v.status == "processing"} == {1, 6}


def test_scans_without_a_class_are_spread_when_lessons_are_looked_up(spark):
    lessons = dims(spark)["schedules_ref"]
    start = dt.datetime(2026, 7, 20, 7)
    # made-up gate scans of one Monday
    rows = [(None, start + dt.timedelta(seconds=n)) for n in range(500)]
    scans = spark.createDataFrame(rows, "class_of_device string, recorded_at timestamp_ntz")
    usual = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = checkin.resolve_lesson(scans, lessons, "class_of_device", "class_id").select(
            "schedule_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert len(found) == 500 and {r.schedule_id for r in found} == {None}
    assert len({r.task for r in found}) > 1
