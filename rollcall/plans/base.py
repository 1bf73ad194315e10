"""Shared building blocks of the jobs: the check-in verdicts, the event log and the rollups.

Each function takes the folder holding the tables and returns a DataFrame.
Those that read the event log more than once write it first, unless they are
given one, so that requests are judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import checkin, rollup
from rollcall.operators import corrections as corr
from rollcall.sources import eventlog
from rollcall.sources.schemas import EVENT_LOG_COLUMNS
from rollcall.sources.tables import Tables, new_run_dir


def device_verdicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checkin.device_checkin(t.device_requests, t.devices, t.credentials, t.people_ref,
                                  t.schedules_ref)


def teacher_verdicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checkin.teacher_checkin(t.teacher_requests, t.schools_ref, t.school_networks)


def event_log(spark: SparkSession, root: str, with_payload: bool = False) -> DataFrame:
    """The event log both channels produce over the whole input."""
    t = Tables(spark, root)
    devices = checkin.device_log(t.device_requests, t.devices, t.credentials, t.people_ref, t.schedules_ref)
    ev = devices.unionByName(checkin.teacher_events(teacher_verdicts(spark, root)))
    return ev if with_payload else ev.select(*EVENT_LOG_COLUMNS)


def written_event_log(spark: SparkSession, root: str) -> DataFrame:
    """``event_log`` written to a fresh folder and read back, for jobs that read it several times."""
    return eventlog.staged(spark, event_log(spark, root), new_run_dir(spark, "events"))


def device_event_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checkin.device_log(t.device_requests, t.devices, t.credentials, t.people_ref, t.schedules_ref).select(
        *EVENT_LOG_COLUMNS)


def daily(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    return rollup.attendance_daily(events if events is not None else event_log(spark, root))


def period(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    return rollup.attendance_period(events if events is not None else event_log(spark, root))


def late(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """Daily and lesson rows with lateness applied (07:00:00 daily cutoff, no grace)."""
    events = events if events is not None else written_event_log(spark, root)
    t = Tables(spark, root)
    return rollup.late_status(rollup.attendance_daily(events), rollup.attendance_period(events),
                              t.schedules_ref)


def filled_daily(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """Daily rows with lateness plus Alpa rows for expected people without attendance."""
    events = events if events is not None else written_event_log(spark, root)
    t = Tables(spark, root)
    lt = late(spark, root, events).filter(F.col("source_table") == "attendance_daily")
    return rollup.absence_fill(lt, rollup.school_calendar(events),
                               rollup.expected_people(t.people_ref, t.schools_ref))


def corrected_daily(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """``filled_daily`` after approved corrections."""
    t = Tables(spark, root)
    rows = filled_daily(spark, root, events)
    return corr.apply_to_daily(rows, t.attendance_correction_log)


def corrected_period(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    rows = late(spark, root, events).filter(F.col("source_table") == "attendance_period")
    return corr.apply_to_period(rows, t.attendance_correction_log)
