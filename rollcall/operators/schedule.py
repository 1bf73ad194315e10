"""Lesson timetable operators: lesson tagging, timetable anomalies and lesson-day reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import hms_to_seconds, iso_weekday, join_reasons
from rollcall.operators.checkin import resolve_lesson

BUCKET_S = 3600


def teacher_schedule_resolve(teacher_events: DataFrame, schedules: DataFrame) -> DataFrame:
    """Tag teacher events with the lesson that teacher is teaching at that moment."""
    return resolve_lesson(teacher_events, schedules, "person_id", "teacher_id").select(
        "id", "person_id", "school_id", "recorded_at", "schedule_id")


def person_classes(people: DataFrame) -> DataFrame:
    """Class of each (person_id, person_type); repeated rows are copies."""
    return people.groupBy("person_id", "person_type").agg(F.min("class_id").alias("person_class_id"))


def schedule_anomaly(events: DataFrame, devices: DataFrame, people: DataFrame) -> DataFrame:
    """Classroom scans outside any lesson, and students scanning in another class's room."""
    rooms = (devices.filter(F.col("default_class_id").isNotNull())
             .select(F.col("id").alias("device_id"), "default_class_id"))
    ev = events.join(rooms, "device_id").join(person_classes(people), ["person_id", "person_type"], "left")
    wrong = (F.col("person_type") == "student") & (
        F.col("person_class_id").isNull() | (F.col("person_class_id") != F.col("default_class_id")))
    reasons = join_reasons(("out_of_schedule", F.col("schedule_id").isNull()), ("wrong_class", wrong))
    return ev.select("id", "device_id", "person_id", "person_type", "schedule_id", reasons.alias("reasons"))


def _slot_buckets(schedules: DataFrame, key: str) -> DataFrame:
    s = (schedules.filter(F.col("is_active"))
         .select("schedule_id", F.col(key).alias("k"), "day_of_week",
                 hms_to_seconds("start_time").alias("s"), hms_to_seconds("end_time").alias("e"))
         .filter(F.col("e") > F.col("s")))
    return s.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("s") / BUCKET_S),
                                                       F.floor(F.col("e") / BUCKET_S))))


def schedule_overlaps(schedules: DataFrame) -> DataFrame:
    """Pairs of active lessons of one class, or of one teacher, that share time on a weekday.

    Touching counts. Each lesson is spread over the hour buckets it spans and
    pairs are matched within a bucket, so the join compares only lessons that
    share an hour instead of every pair of a class or teacher; a pair is kept
    only in the bucket of its later start, so it appears once.
    """
    out = None
    for kind, key in (("class", "class_id"), ("teacher", "teacher_id")):
        a = _slot_buckets(schedules, key).alias("a")
        b = _slot_buckets(schedules, key).alias("b")
        later = F.greatest(F.col("a.s"), F.col("b.s"))
        pairs = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.day_of_week") == F.col("b.day_of_week"))
                       & (F.col("a.bucket") == F.col("b.bucket"))
                       & (F.col("a.schedule_id") < F.col("b.schedule_id"))
                       & (F.col("a.s") <= F.col("b.e")) & (F.col("b.s") <= F.col("a.e"))
                       & (F.col("a.bucket") == F.floor(later / BUCKET_S)))
        part = pairs.select(F.lit(kind).alias("kind"), F.col("a.schedule_id").alias("schedule_a"),
                            F.col("b.schedule_id").alias("schedule_b"),
                            F.col("a.day_of_week").alias("day_of_week"),
                            (F.least(F.col("a.e"), F.col("b.e")) - later).cast("int").alias("overlap_s"))
        out = part if out is None else out.unionByName(part)
    return out


def lesson_days(schedules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every active, well-formed lesson paired with each school day of its weekday."""
    lessons = (schedules.filter(F.col("is_active") & F.col("day_of_week").between(1, 7)
                                & (hms_to_seconds("end_time") > hms_to_seconds("start_time")))
               .select("schedule_id", "school_id", "class_id", "teacher_id",
                       F.col("day_of_week").cast("int").alias("dow"), "start_time", "end_time"))
    days = calendar.select("school_id", "date", iso_weekday("date").alias("dow"))
    return lessons.join(days, ["school_id", "dow"]).drop("dow")


def teaching_attendance(lessons_by_day: DataFrame, daily: DataFrame) -> DataFrame:
    """Whether each lesson's teacher was at school that day and on time."""
    t = daily.filter(F.col("person_type") == "teacher").select(
        "school_id", F.col("person_id").alias("teacher_id"), "date", "first_check_in")
    j = lessons_by_day.join(t, ["school_id", "teacher_id", "date"], "left")
    fi = hms_to_seconds("first_check_in")
    present = F.coalesce(fi.isNotNull() & (fi <= hms_to_seconds("end_time")), F.lit(False))
    return j.select("schedule_id", "date", "school_id", "teacher_id", "first_check_in",
                    present.alias("present"), (fi <= hms_to_seconds("start_time")).alias("on_time"))


def lesson_coverage(lessons_by_day: DataFrame, devices: DataFrame, people: DataFrame,
                    period: DataFrame) -> DataFrame:
    """Per lesson and day: class size, students scanned into the lesson, and how many were of the class."""
    rooms = devices.filter(F.col("default_class_id").isNotNull()).select(
        F.col("default_class_id").alias("class_id")).distinct()
    ld = lessons_by_day.join(rooms, "class_id", "left_semi")
    sizes = (people.filter(F.col("is_active") & (F.col("person_type") == "student")
                           & F.col("class_id").isNotNull())
             .groupBy("class_id").agg(F.countDistinct("person_id").alias("class_size")))
    classes = person_classes(people).filter(F.col("person_type") == "student")
    scans = (period.filter(F.col("person_type") == "student")
             .select("schedule_id", "date", "person_id").distinct()
             .join(classes.select("person_id", "person_class_id"), "person_id", "left"))
    ld = ld.join(sizes, "class_id", "left").withColumn("class_size", F.coalesce("class_size", F.lit(0)))
    j = ld.join(scans, ["schedule_id", "date"], "left")
    out = j.groupBy("schedule_id", "date", "class_id", "class_size").agg(
        F.count("person_id").alias("scanned"),
        F.count(F.when(F.col("person_class_id") == F.col("class_id"), 1)).alias("of_class"))
    return out.select("schedule_id", "date", "class_id", F.col("class_size").cast("bigint"), "scanned",
                      "of_class", F.when(F.col("class_size") > 0,
                                         F.col("of_class") / F.col("class_size")).alias("share"))
