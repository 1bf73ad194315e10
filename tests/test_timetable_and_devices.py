"""Timetable, device fleet, enrollment and misuse jobs on small logs made up for the tests."""

import datetime as dt
import json

import pytest

from rollcall.operators import enrollment, fraud, quality, schedule
from rollcall.sources.schemas import EVENT_LOG, SCHEMAS
from tests.fixtures import CLASS, GATE_KEY, LESSON, SCHOOL, STUDENT, T0, TEACHER, dims, sha, utc


def event(i, at, person=STUDENT, kind="student", device="d-lab", lesson=LESSON):
    at = dt.datetime.fromisoformat(f"2026-03-{at}")
    return (i, SCHOOL, device, lesson, person, kind, "rfid", "check_in", True, None, "{}", at, at.date())


def got(df, *columns):
    return {tuple(str(v) if isinstance(v, (dt.date, dt.datetime)) else v for v in r) for r in df.select(*columns or df.columns).collect()}


def lesson(i, day=1, start="07:00:00", end="08:00:00", group="c1", teacher="t1", active=True):
    return (i, SCHOOL, group, "Art", teacher, day, start, end, active, T0)


def test_teachers_are_tagged_with_the_lesson_they_teach(spark):
    lessons = spark.createDataFrame([lesson("b"), lesson("a", start="08:00:00", end="09:00:00"), lesson("off", active=False),
                                     lesson("night", start="23:00:00", end="06:00:00"), lesson("tue", 2)], SCHEMAS["schedules_ref"])
    times = {1: "02 06:59:59", 2: "02 07:00:00", 3: "02 08:00:00", 4: "02 09:00:01", 5: "02 23:30:00", 6: "03 07:30:00"}
    events = spark.createDataFrame([event(i, at, "t1", "teacher", None, None) for i, at in times.items()], EVENT_LOG)
    assert got(schedule.teacher_schedule_resolve(events, lessons), "id", "schedule_id") == {
        (1, None), (2, "b"), (3, "a"), (4, None), (5, None), (6, "tue")}


def test_scans_in_the_wrong_room_or_outside_lessons(spark):
    d = dims(spark)
    own = (STUDENT + "2", SCHOOL, "student", "x", CLASS, None, True, T0)
    people = d["people_ref"].union(spark.createDataFrame([own], SCHEMAS["people_ref"]))
    rows = [event(1, "02 08:00:00", own[0]), event(2, "02 08:00:00"), event(3, "02 08:00:00", TEACHER, "teacher", lesson=None),
            event(4, "02 08:00:00", "unknown", lesson=None), event(5, "02 08:00:00", device="d-gate")]
    assert got(schedule.schedule_anomaly(spark.createDataFrame(rows, EVENT_LOG), d["devices"], people), "id", "reasons") == {
        (1, None), (2, "wrong_class"), (3, "out_of_schedule"), (4, "out_of_schedule,wrong_class")}


def test_overlapping_lessons(spark):
    rows = [lesson("a"), lesson("b", start="08:00:00", end="10:30:00"), lesson("c", start="09:59:00", end="12:00:00", group="c2"),
            lesson("d", 2), lesson("e", start="07:30:00", end="07:40:00", active=False), lesson("f", start="07:00:00", end="07:10:00", group="c1", teacher="t2")]
    found = got(schedule.schedule_overlaps(spark.createDataFrame(rows, SCHEMAS["schedules_ref"])))
    assert found == {("class", "a", "b", 1, 0), ("teacher", "a", "b", 1, 0), ("teacher", "b", "c", 1, 1860), ("class", "a", "f", 1, 600)}


def test_lessons_of_a_day_with_their_teachers_and_students(spark):
    day = dt.date(2026, 3, 2)
    d = dims(spark)
    calendar = spark.createDataFrame([(SCHOOL, day), (SCHOOL, dt.date(2026, 3, 3))], "school_id string, date date")
    lessons = spark.createDataFrame([lesson("a", group=CLASS), lesson("b", start="09:00:00", end="10:00:00", teacher="t2"),
                                     lesson("bad", 8), lesson("c", teacher="t3")], SCHEMAS["schedules_ref"])
    days = schedule.lesson_days(lessons, calendar)
    daily = spark.createDataFrame([(SCHOOL, "t1", "teacher", day, "07:00:01"), (SCHOOL, "t2", "teacher", day, "10:00:01"),
                                   (SCHOOL, "t3", "staff", day, "06:00:00")],
                                  "school_id string, person_id string, person_type string, date date, first_check_in string")
    assert got(schedule.teaching_attendance(days, daily), "schedule_id", "date", "first_check_in", "present", "on_time") == {
        ("a", "2026-03-02", "07:00:01", True, False), ("b", "2026-03-02", "10:00:01", False, False), ("c", "2026-03-02", None, False, None)}
    student = lambda p, group, active=True: (p, SCHOOL, "student", p, group, None, active, T0)
    people = spark.createDataFrame([student("p1", CLASS), student("p2", CLASS), student("p3", CLASS, False), student("p4", "c1")], SCHEMAS["people_ref"])
    scans = spark.createDataFrame([("a", day, p, "student") for p in ("p1", "p4")] + [("a", day, "t1", "teacher")],
                                  "schedule_id string, date date, person_id string, person_type string")
    assert got(schedule.lesson_coverage(days, d["devices"], people, scans)) == {("a", "2026-03-02", CLASS, 2, 2, 1, 0.5)}


def request(i, at, key=GATE_KEY, taken=None, body=None):
    return (i, utc(f"2026-03-{at}"), key, body or json.dumps({"method": "rfid"} | ({"client_timestamp": taken} if taken else {})))


def test_enrollment_gives_the_first_failure(spark):
    d = dims(spark)
    claim = lambda role="admin", exp=2_000_000_000: ("u", SCHOOL, role, exp)
    ask = lambda i, value="new", claims=claim(), person=STUDENT, method="rfid", at="02 07:00:00": (
        i, utc(f"2026-03-{at}"), claims, person, "student", method, value)
    rows = [ask(1, claims=None), ask(2, claims=claim(exp=5)), ask(3, claims=claim("Admin")), ask(4, method="RFID"), ask(5, person="x"), ask(6, method="face"),
            ask(7, ""), ask(8, "tag 9F:27:B1"), ask(9, "Z"), ask(10, "Z", at="02 06:00:00"), ask(11, "z "), ask(12, "Z", method="qr")]
    verdicts = enrollment.credential_enrollment(spark.createDataFrame(rows, SCHEMAS["enrollment_requests"]), d["people_ref"], d["credentials"])
    assert got(verdicts, "request_id", "verdict", "credential_hash") == {
        (1, "missing_token", None), (2, "invalid_token", None), (3, "forbidden", None), (4, "invalid_method", None), (5, "person_not_found", None),
        (6, "queued", None), (7, "missing_credential", None), (8, "credential_exists", None), (9, "duplicate_in_batch", None),
        (10, "enrolled", sha("Z")), (11, "enrolled", sha("z ")), (12, "enrolled", sha("Z"))}
    new = enrollment.enrolled_credentials(verdicts)
    assert got(new, "method", "credential_hash", "enrolled_at") == {
        ("rfid", sha("Z"), "2026-03-02 06:00:00"), ("rfid", sha("z "), "2026-03-02 07:00:00"), ("qr", sha("Z"), "2026-03-02 07:00:00")}
    assert new.select("id").distinct().count() == 3


def test_face_templates_survive_encryption(spark):
    key = "made-up key of 32 bytes for test"
    owner = lambda i, method="face", active=True: (i, SCHOOL, STUDENT, "student", method, None, active, T0, None)
    owners = spark.createDataFrame([owner("c1"), owner("c2", active=False), owner("c3", "rfid")], SCHEMAS["credentials"])
    faces = spark.createDataFrame([(c, [0.5, -1.25], "m", 90.123, T0) for c in ("c1", "c2", "c3")],
                                  "credential_id string, embedding array<float>, model_version string, quality_score double, created_at timestamp_ntz")
    stored = enrollment.face_template_enroll(faces, owners, key)
    back = enrollment.decrypt_templates(stored, key).collect()
    assert [(r.credential_id, r.embedding, str(r.quality_score)) for r in back] == [("c1", [0.5, -1.25], "90.12")]


def test_cards_nobody_holds(spark):
    at = dt.datetime(2026, 3, 2, 7)
    miss = lambda value, n, day=0, school=SCHOOL, why="credential_not_found": [(school, "rfid", value, why, at + dt.timedelta(days=day + i)) for i in range(n)]
    verdicts = spark.createDataFrame(miss("h1", 3) + miss("h2", 2) + miss("h3", 9, why=None) + miss(sha("tag 9F:27:B1"), 3, school="s2"),
                                     "school_id string, method string, credential_hash string, reason string, recorded_at timestamp_ntz")
    found = got(fraud.unenrolled_cards(verdicts, dims(spark)["credentials"]), "school_id", "value_hash", "requests", "days", "also_at_other_school")
    assert found == {(SCHOOL, "h1", 3, 3, False), ("s2", sha("tag 9F:27:B1"), 3, 3, True)}


def test_people_whose_cards_always_come_together(spark):
    n = iter(range(1000))
    pair = lambda day, first, second, gap=2, at="07:00:": [event(next(n), f"{day:02} {at}{10 + i * gap:02}", p) for i, p in enumerate((first, second))]
    rows = [e for day in (2, 3, 4) for e in pair(day, "ann", "bob") + pair(day, "bob", "cy", at="08:00:") + pair(day, "dee", "eve", 3, "09:00:")]
    rows += [e for day in (2, 3) for e in pair(day, "fay", "gus", at="10:00:")]
    pairs = fraud.buddy_scan_pairs(spark.createDataFrame(rows, EVENT_LOG))
    assert got(pairs, "person_a", "person_b", "pair_days", "occurrences", "devices") == {("ann", "bob", 3, 3, 1), ("bob", "cy", 3, 3, 1)}
    assert got(fraud.buddy_groups(pairs), "person_id", "group_size") == {("ann", 3), ("bob", 3), ("cy", 3)}


def test_state_of_credentials(spark):
    card = lambda i, person=STUDENT, value="h", active=True, gone=None, method="rfid", school=SCHOOL: (
        i, school, person, "student", method, value, active, T0, gone)
    rows = [card("ok", value="a"), card("c1", gone=T0), card("c2", active=False), card("c3", "nobody"), card("c4", school="s2", value="q", method="qr")]
    owners, people = spark.createDataFrame(rows, SCHEMAS["credentials"]), dims(spark)["people_ref"]
    assert got(quality.credential_hygiene(owners, people), "credential_id", "problem") == {
        ("c1", "revoked_but_active"), ("c2", "inactive_unrevoked"), ("c3", "person_missing"), ("c4", "other_school")}
    assert got(quality.shared_credential_hashes(owners)) == {("rfid", "h", 2, 1, True)}
    assert got(quality.credential_coverage(people, owners)) == {(SCHOOL, "student", 1, 1, 0, 0, 1.0), (SCHOOL, "teacher", 1, 0, 0, 1, 0.0)}
