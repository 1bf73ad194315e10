"""Attendance reports against values worked out by hand; all people and days are made up for the tests."""

import datetime as dt

import pytest

from rollcall.operators import reports, rollup
from rollcall.sources.schemas import SCHEMAS
from tests.fixtures import T0

DAILY = ("school_id string, person_id string, person_type string, date date, status string, first_check_in string, "
         "last_check_out string, has_anomaly boolean, primary_method string")
#: Monday 2 March 2026 to Friday, then the next Monday.
DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6, 9)]
STATUS = {"H": "Hadir", "T": "Terlambat", "S": "Sakit", "I": "Izin", "A": "Alpa"}
WEEKS = {("s1", "ann"): "HTAHHH", ("s1", "bob"): "AAASIT", ("s1", "cy"): "HHHHHA", ("s2", "dee"): "AAAAAA"}


def row(school, person, kind, day, status, came=None, left=None, odd=False):
    return (school, person, kind, day, STATUS[status], came, left, odd, "rfid" if came else None)


@pytest.fixture(scope="module")
def daily(spark):
    rows = [row(school, p, "student", day, s, {"H": "06:50:00", "T": "07:10:59"}.get(s), odd=s == "T")
            for (school, p), week in WEEKS.items() for day, s in zip(DAYS, week)]
    rows += [row("s1", "tom", "teacher", DAYS[0], "T", "08:00:30", "12:00:00"), row("s1", "tom", "teacher", DAYS[1], "A")]
    return spark.createDataFrame(rows, DAILY).repartition(3)


@pytest.fixture(scope="module")
def people(spark):
    person = lambda p, group, grade, kind="student": (p, "s1", kind, p, group, grade, True, T0)
    return spark.createDataFrame([person("ann", "c1", "7"), person("ann", "c1", "7"), person("bob", "c1", "8"), person("cy", None, None),
                                  person("ann", "staff room", "x", "staff")], SCHEMAS["people_ref"])


def got(df, *columns):
    return {tuple(str(v) if isinstance(v, (dt.date, dt.datetime)) else v for v in r) for r in df.select(*columns or df.columns).collect()}


def test_daily_rate(daily):
    assert ("s1", "2026-03-02", 3, 2, 0, 0, 0, 1, 2 / 3) in got(reports.daily_attendance_rate(daily))
    assert ("s1", "2026-03-09", 3, 1, 1, 0, 0, 1, 2 / 3) in got(reports.daily_attendance_rate(daily))
    assert reports.daily_attendance_rate(daily).count() == 12


def test_weekly_classes(daily, people):
    assert got(reports.class_attendance_weekly(daily, people)) == {
        ("c1", "2026-03-02", 10, 4, 1, 2, 0.4), ("c1", "2026-03-09", 2, 2, 1, 0, 1.0)}


def test_chronic_absence(daily, people):
    assert got(reports.chronic_absence(daily, people)) == {
        ("s1", "ann", "c1", 6, 1, 1 / 6), ("s1", "bob", "c1", 6, 3, 0.5), ("s1", "cy", None, 6, 1, 1 / 6), ("s2", "dee", None, 6, 6, 1.0)}
    assert reports.chronic_absence(daily, people, 0.5).count() == 2


def test_streaks(daily):
    # s2 has no event on the third day, so its days are fewer
    calendar = daily.select("school_id", "date").distinct().filter("school_id = 's1' or date != '2026-03-04'")
    assert got(reports.attendance_streaks(daily, calendar)) == {
        ("s1", "ann", 3, "2026-03-05", 3), ("s1", "bob", 1, "2026-03-09", 1), ("s1", "cy", 5, "2026-03-02", 0), ("s2", "dee", 0, None, 0)}


def test_district_totals(daily, people):
    found = got(reports.attendance_rollup_cube(daily, people))
    assert {("all", None, None, None, 24, 11, 2, 11)} == {r for r in found if r[0] == "all"}
    assert {r for r in found if r[0] == "school"} == {("school", "s1", None, None, 18, 11, 2, 5), ("school", "s2", None, None, 6, 0, 0, 6)}
    assert ("school_week", "s1", None, "2026-03-02", 15, 9, 2, 4) in found
    assert {r for r in found if r[0] == "grade_week" and r[1] == "s1" and r[3] == "2026-03-09"} == {
        ("grade_week", "s1", "7", "2026-03-09", 1, 1, 0, 0), ("grade_week", "s1", "8", "2026-03-09", 1, 1, 0, 0),
        ("grade_week", "s1", None, "2026-03-09", 1, 0, 0, 1)}


def test_monthly_report(daily):
    found = got(reports.monthly_person_report(daily.drop("has_anomaly"), daily))
    assert ("s1", "ann", "student", "2026-03-01", 6, 4, 1, 0, 0, 1, 1, 10) in found
    assert ("s1", "tom", "teacher", "2026-03-01", 2, 0, 1, 0, 0, 1, 0, 60) in found and len(found) == 5


def test_time_on_site(spark):
    times = [("07:00:00", "07:59:59"), ("07:00:00", "07:00:00"), ("07:00:00", None), (None, "12:00:00"), ("12:00:00", "07:00:00")]
    rows = [row("s1", f"p{i}", "student", DAYS[0], "H", *t) for i, t in enumerate(times)]
    found = got(reports.time_on_site(spark.createDataFrame(rows, DAILY)), "person_id", "minutes_on_site", "open_day")
    assert found == {("p0", 59, False), ("p1", None, False), ("p2", None, True), ("p3", None, False), ("p4", None, False)}


def test_estimates_are_exact_on_few_rows(spark, daily):
    rows = [("s1", DAYS[0], f"p{i % 7}", "student") for i in range(30)] + [("s1", DAYS[0], None, None), ("s1", DAYS[0], "p1", "staff")]
    events = spark.createDataFrame(rows, "school_id string, date date, person_id string, person_type string")
    assert got(reports.approx_daily_attendees(events)) == {("s1", "2026-03-02", 8.0, 31)}
    # 11 arrivals of students: 9 at 06:50:00 and 2 at 07:10:59
    assert got(reports.approx_arrival_quantiles(daily)) == {("s1", 11, 24600.0, 25859.0)}


def test_double_tappers(spark):
    flagged = lambda person, n, flag="duplicate_scan_within_5s", school="s1": [(school, person, "student", flag)] * n
    rows = [x for i in range(12) for x in flagged(f"p{i:02}", 1 + (i == 7))] + flagged("q", 9, None) + flagged("z", 1, school="s2")
    found = got(reports.top_double_tappers(spark.createDataFrame(
        rows, "school_id string, person_id string, person_type string, flagged_reason string")), "school_id", "rank", "person_id", "flags")
    order = ["p07", *[f"p{i:02}" for i in range(12) if i != 7]][:10]
    assert found == {("s1", i, p, 1 + (p == "p07")) for i, p in enumerate(order, 1)} | {("s2", 1, "z", 1)}


def test_outcomes_and_teacher_reports(spark):
    at = dt.datetime(2026, 3, 2, 23, 59)
    columns = ("school_id string, person_id string, recorded_at timestamp_ntz, status string, reason string, gps_in_radius boolean, "
               "network_recognized boolean, client_ip string, distance_m double")
    ping = lambda person, inside, known, far, ip="10.0.0.1", status="accepted": (
        "s1", person, at, status, None if status == "accepted" else "x", inside, known, ip, float(far))
    rows = [ping("far", i > 3, i % 2 == 0, 10 * i) for i in range(6)] + [ping("near", i > 2, True, i, "10.0.0.2") for i in range(7)]
    rows += [ping("few", False, False, 9) for _ in range(4)] + [ping("far", False, False, 999, status="rejected")] * 3
    verdicts = spark.createDataFrame(rows, columns)
    # distances 0, 10, .. 50 of which four are outside
    assert got(reports.teacher_gps_outliers(verdicts)) == {("s1", "far", 6, 4, 3, 4 / 6, 25.0)}
    networks = spark.createDataFrame([("s1", " 10.0.0.2\t"), ("s2", "10.0.0.1")], "school_id string, ip_or_hostname string")
    found = got(reports.teacher_network_usage(verdicts.filter("person_id != 'few'"), networks), "client_ip", "checkins", "teachers", "listed")
    assert found == {("10.0.0.1", 6, 1, False), ("10.0.0.2", 7, 1, True)}
    scans = verdicts.limit(0).unionByName(spark.createDataFrame([(None, None, at, "rejected", "missing_device_key", None, None, None, None)], columns))
    assert got(reports.request_outcome_summary(scans, verdicts)) == {
        ("device", None, "2026-03-02", "rejected", "missing_device_key", 1), ("teacher", "s1", "2026-03-02", "accepted", None, 17),
        ("teacher", "s1", "2026-03-02", "rejected", "x", 3)}


def test_status_lookup(spark, daily):
    change = lambda source, table="attendance_daily": (source, table, source, "u", "r", "{}", "{}", "pending", None, None, T0)
    asked = [change("s1|ann|student|2026-03-03"), change("s9|ann|student|2026-03-03"), change("s1|ann|student|2027-01-01"),
             change("s1|bob|student|2026-03-02|lesson", "attendance_period")]
    keys = reports.correction_keys(spark.createDataFrame([(str(i), *r[1:]) for i, r in enumerate(asked)], SCHEMAS["attendance_correction_log"]))
    found = got(reports.daily_status_lookup(keys, daily))
    assert found == {("ann", "student", "2026-03-03", "s1", "Terlambat", "07:10:59", None, "rfid", True),
                     ("ann", "student", "2027-01-01", None, None, None, None, None, None)}


def test_absences_are_filled_on_school_days_only(spark, daily):
    calendar = spark.createDataFrame([("s1", DAYS[0]), ("s1", dt.date(2026, 3, 7)), ("s3", DAYS[0])], "school_id string, date date")
    expected = spark.createDataFrame([("s1", "ann", "student"), ("s3", "eve", "staff")], "school_id string, person_id string, person_type string")
    rows = daily.withColumnRenamed("has_anomaly", "total_events").withColumn("total_events", rollup.F.lit(1))
    leaves = spark.createDataFrame([("eve", "staff", DAYS[0], "Izin")], "person_id string, person_type string, date date, status string")
    found = got(rollup.absence_fill(rows, calendar, expected, leaves).filter("total_events = 0"), "school_id", "person_id", "date", "status")
    assert found == {("s1", "ann", "2026-03-07", "Alpa"), ("s3", "eve", "2026-03-02", "Izin")}
