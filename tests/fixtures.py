"""Small hand-built tables: one school, its network, people, cards, devices and a lesson.

All values are made up for the tests.
"""

import datetime as dt
import hashlib
from decimal import Decimal

from rollcall.sources.schemas import SCHEMAS

SCHOOL = "school-birch"
STUDENT = "student-mira"
TEACHER = "teacher-oskar"
LESSON = "lesson-biology"
CLASS = "class-7c"
CARD = "tag 9F:27:B1"
GATE_KEY, LAB_KEY = "north door secret", "room 12 secret"
T0 = dt.datetime(2026, 3, 2)


def sha(x: str) -> str:
    return hashlib.sha256(x.encode()).hexdigest()


def utc(local: str) -> dt.datetime:
    """A Jakarta wall-clock time as an aware UTC instant."""
    t = dt.datetime.fromisoformat(local) - dt.timedelta(hours=7)
    return t.replace(tzinfo=dt.timezone.utc)


def dims(spark, lessons=None, credentials=None):
    schools = [(SCHOOL, "Birch School", Decimal("-6.9000000"), Decimal("107.6000000"), 150, True, T0)]
    people = [(STUDENT, SCHOOL, "student", "Mira", None, None, True, T0),
              (TEACHER, SCHOOL, "teacher", "Oskar", None, None, True, T0)]
    lessons = lessons or [(LESSON, SCHOOL, CLASS, "Biology", TEACHER, 1, "07:00:00", "11:00:00", True, T0)]
    networks = [("n1", SCHOOL, "Office", "198.51.100.7", False, False, True, T0, T0),
                ("n2", SCHOOL, "Room 12", "198.51.100.8", False, True, True, T0, T0)]
    devices = [("d-gate", SCHOOL, "ND", "North door", "rfid_reader", None, None, None, sha(GATE_KEY), None,
                True, T0, T0),
               ("d-lab", SCHOOL, "R12", "Room 12", "rfid_reader", None, CLASS, None, sha(LAB_KEY), None, True,
                T0, T0)]
    credentials = credentials or [("c1", SCHOOL, STUDENT, "student", "rfid", sha(CARD), True, T0, None)]
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return {"schools_ref": make("schools_ref", schools), "people_ref": make("people_ref", people),
            "schedules_ref": make("schedules_ref", lessons), "school_networks": make("school_networks", networks),
            "devices": make("devices", devices), "credentials": make("credentials", credentials)}


def scan(rid, local, key=GATE_KEY, method="rfid", event="check_in", value=CARD, body=None):
    import json
    b = body if body is not None else json.dumps({"method": method, "event_type": event,
                                                  "credential_value": value})
    return (rid, utc(local), key, b)


def device_requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["device_requests"])
