"""Attendance rollups of the event log and the statuses derived from them.

Daily rows are one per (school, person, person type, local date); lesson rows
add the schedule. Every measure is a plain aggregate, so Spark computes it as
a partial aggregation before the shuffle: a person, class or school with a
large share of the events never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import hms_of, hms_to_seconds
from rollcall.sources.schemas import DAILY_COLUMNS, PERIOD_COLUMNS

DAILY_KEY = ["school_id", "person_id", "person_type", "date"]
PERIOD_KEY = ["school_id", "schedule_id", "person_id", "person_type", "date"]
#: The order in which a lesson row's key makes up its source id.
PERIOD_SOURCE = [*DAILY_KEY, "schedule_id"]
#: Students and staff are late after this time unless their school sets another.
DAILY_CUTOFF = "07:00:00"
PRESENT = ["Hadir", "Terlambat"]
EXCUSED = ["Sakit", "Izin"]


def _measures():
    is_in = F.col("event_type") == "check_in"
    is_out = F.col("event_type") == "check_out"
    first_in = F.min(F.when(is_in, F.col("recorded_at")))
    last_out = F.max(F.when(is_out, F.col("recorded_at")))
    method = F.min_by(F.col("method"), F.when(is_in, F.struct("recorded_at", "id")))
    return [hms_of(first_in).alias("first_check_in"), hms_of(last_out).alias("last_check_out"),
            F.lit("Hadir").alias("status"), method.alias("primary_method"),
            F.count(F.lit(1)).cast("int").alias("total_events"),
            F.bool_or(F.col("flagged_reason").isNotNull()).alias("has_anomaly")]


def attendance_daily(events: DataFrame) -> DataFrame:
    """One daily row per person and school day; flagged and lesson events count too."""
    rows = events.filter(F.col("person_id").isNotNull())
    return rows.groupBy(*DAILY_KEY).agg(*_measures()).select(*DAILY_COLUMNS)


def daily_sums(events: DataFrame, *group: str) -> DataFrame:
    """What ``merged_daily`` needs of ``events``: one row per person, school day and value of ``group``."""
    is_in, is_out = F.col("event_type") == "check_in", F.col("event_type") == "check_out"
    return events.filter(F.col("person_id").isNotNull()).groupBy(*group, *DAILY_KEY).agg(
        F.min(F.when(is_in, F.struct("recorded_at", "id", "method"))).alias("first_in"),
        F.max(F.when(is_out, F.col("recorded_at"))).alias("last_out"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("flagged_reason").isNotNull()).alias("flagged"))


def merged_daily(sums: DataFrame) -> DataFrame:
    """The rows of ``attendance_daily`` from the sums of disjoint parts of the events."""
    merged = sums.groupBy(*DAILY_KEY).agg(
        F.min("first_in").alias("_in"), F.max("last_out").alias("_out"),
        F.sum("events").cast("int").alias("total_events"), F.bool_or("flagged").alias("has_anomaly"))
    return merged.select(
        *DAILY_KEY, hms_of("_in.recorded_at").alias("first_check_in"), hms_of("_out").alias("last_check_out"),
        F.lit("Hadir").alias("status"), F.col("_in.method").alias("primary_method"),
        "total_events", "has_anomaly").select(*DAILY_COLUMNS)


def attendance_period(events: DataFrame) -> DataFrame:
    """One lesson row per person, lesson and day, from lesson-tagged student and teacher events."""
    rows = events.filter(F.col("person_id").isNotNull() & F.col("schedule_id").isNotNull()
                         & F.col("person_type").isin("student", "teacher"))
    return rows.groupBy(*PERIOD_KEY).agg(*_measures()).select(*PERIOD_COLUMNS)


def is_late(first_check_in: Column | str, cutoff: Column | str, grace_s: int = 0) -> Column:
    """Whether a first check-in is strictly after cutoff + grace; not so if either is null."""
    return F.coalesce(hms_to_seconds(first_check_in) > hms_to_seconds(cutoff) + grace_s, F.lit(False))


def late_status(daily: DataFrame, period: DataFrame, schedules: DataFrame,
                daily_cutoff: str = DAILY_CUTOFF, grace_s: int = 0,
                cutoffs: DataFrame | None = None) -> DataFrame:
    """Status Terlambat when the first check-in is strictly after cutoff + grace.

    Daily rows use ``daily_cutoff`` (or a per-school ``cutoffs`` table of
    ``school_id, late_after``); lesson rows use their lesson's start time.
    Rows keep every column and get ``source_table``.
    """
    d = daily.withColumn("source_table", F.lit("attendance_daily")).withColumn(
        "schedule_id", F.lit(None).cast("string"))
    if cutoffs is not None:
        d = d.join(cutoffs.select("school_id", F.col("late_after").alias("_cut")), "school_id", "left")
    else:
        d = d.withColumn("_cut", F.lit(daily_cutoff))
    starts = schedules.select("schedule_id", F.col("start_time").alias("_cut")).dropDuplicates(["schedule_id"])
    p = period.withColumn("source_table", F.lit("attendance_period")).join(starts, "schedule_id", "left")
    both = d.unionByName(p)
    return both.withColumn("status", F.when(is_late("first_check_in", "_cut", grace_s), F.lit("Terlambat"))
                           .otherwise(F.col("status"))).drop("_cut")


LATE_STATUS_COLUMNS = ["source_table", "school_id", "schedule_id", "person_id", "person_type", "date",
                       "first_check_in", "status"]


def school_calendar(events: DataFrame) -> DataFrame:
    """A school's days: the dates on which it logged at least one event."""
    return events.select("school_id", "date").distinct()


def expected_people(people: DataFrame, schools: DataFrame) -> DataFrame:
    """Active people of active schools, one row per (person_id, person_type)."""
    active_schools = schools.filter("is_active").select("school_id")
    return (people.filter("is_active").join(active_schools, "school_id", "left_semi")
            .select("school_id", "person_id", "person_type").distinct())


def absence_fill(daily_late: DataFrame, calendar: DataFrame, expected: DataFrame,
                 leaves: DataFrame | None = None) -> DataFrame:
    """Daily rows plus an absence row for each expected person and school day without one.

    The absence is ``Alpa`` unless a ``leaves`` row (person_id, person_type,
    date, status Sakit or Izin) excuses it. The roster-by-calendar product is
    an equi-join on ``school_id`` whose output is exactly the rows expected,
    and one outer join puts it beside the days with attendance.
    """
    present = daily_late.select(*DAILY_KEY, "status", "first_check_in", "last_check_out", "total_events")
    rows = expected.join(calendar, "school_id").join(present, DAILY_KEY, "full")
    absent = F.col("total_events").isNull()
    status = F.lit("Alpa")
    if leaves is not None:
        lv = leaves.select("person_id", "person_type", "date", F.col("status").alias("_leave"))
        rows = rows.join(lv, ["person_id", "person_type", "date"], "left")
        status = F.coalesce(F.col("_leave"), status)
    return rows.select(*DAILY_KEY, F.when(absent, status).otherwise(F.col("status")).alias("status"), "first_check_in",
                       "last_check_out", F.coalesce("total_events", F.lit(0)).alias("total_events"))


def lesson_absence_fill(period_late: DataFrame, events: DataFrame, schedules: DataFrame, people: DataFrame,
                        schools: DataFrame) -> DataFrame:
    """Lesson rows plus an Alpa row for each student of the class who missed a lesson that took place.

    A lesson takes place on the dates on which the log has an event of it.
    Active students of active schools are expected in the lessons of their class.
    """
    held = events.filter(F.col("schedule_id").isNotNull()).select("schedule_id", "date").distinct().join(
        schedules.select("schedule_id", "class_id").dropDuplicates(["schedule_id"]), "schedule_id")
    students = people.filter(F.col("is_active") & (F.col("person_type") == "student")).join(
        schools.filter("is_active").select("school_id"), "school_id", "left_semi").select(
        "school_id", "person_id", "person_type", "class_id").distinct()
    missing = held.join(students, "class_id").join(
        period_late, ["schedule_id", "person_id", "person_type", "date"], "left_anti")
    filled = missing.select(*PERIOD_KEY, F.lit("Alpa").alias("status"), F.lit(0).alias("total_events"),
                            F.lit(False).alias("has_anomaly"))
    return period_late.select(*PERIOD_COLUMNS).unionByName(filled, allowMissingColumns=True)


ABSENCE_COLUMNS = ["school_id", "person_id", "person_type", "date", "status", "first_check_in",
                   "last_check_out", "total_events"]


def source_id(cols: list[str]):
    """Natural key text of an aggregate row: its key fields joined with ``|``."""
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if c == "date" else F.col(c) for c in cols]
    return F.concat_ws("|", *parts)
