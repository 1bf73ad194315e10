"""Attendance and operations reports over the rollups, verdicts and logs.

Every report is a grouped aggregate (partial aggregation before the
shuffle) or a window over already aggregated rows; none of them collects a
group's raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import hms_to_seconds, week_start
from rollcall.functions.quantiles import exact_median
from rollcall.operators.checkin import DUPLICATE_REASON
from rollcall.operators.rollup import EXCUSED, PRESENT
from rollcall.sources.schemas import ATTENDANCE_STATUSES

STATUS_COUNTS = [("hadir", "Hadir"), ("terlambat", "Terlambat"), ("sakit", "Sakit"), ("izin", "Izin"),
                 ("alpa", "Alpa")]


def _count_if(cond):
    return F.count(F.when(cond, 1))


def _status_counts():
    return [_count_if(F.col("status") == s).alias(n) for n, s in STATUS_COUNTS]


def students(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("person_type") == "student")


def student_classes(people: DataFrame) -> DataFrame:
    return (people.filter(F.col("person_type") == "student").groupBy("person_id")
            .agg(F.min("class_id").alias("class_id"), F.min("grade").alias("grade")))


def daily_attendance_rate(daily: DataFrame) -> DataFrame:
    """Per school and day: students, counts per status and the share present."""
    g = students(daily).groupBy("school_id", "date").agg(F.count(F.lit(1)).alias("students"), *_status_counts())
    return g.withColumn("rate", (F.col("hadir") + F.col("terlambat")) / F.col("students"))


def class_attendance_weekly(daily: DataFrame, people: DataFrame) -> DataFrame:
    """Per class and week: possible, present, late and excused student-days."""
    d = (students(daily).join(student_classes(people).select("person_id", "class_id"), "person_id")
         .filter(F.col("class_id").isNotNull()).withColumn("week_start", week_start("date")))
    g = d.groupBy("class_id", "week_start").agg(
        F.count(F.lit(1)).alias("possible"), _count_if(F.col("status").isin(*PRESENT)).alias("present"),
        _count_if(F.col("status") == "Terlambat").alias("late"),
        _count_if(F.col("status").isin(*EXCUSED)).alias("excused"))
    return g.withColumn("rate", F.col("present") / F.col("possible"))


def chronic_absence(daily: DataFrame, people: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Students absent without leave on at least ``threshold`` of their school days."""
    g = students(daily).groupBy("school_id", "person_id").agg(
        F.count(F.lit(1)).alias("school_days"), _count_if(F.col("status") == "Alpa").alias("alpa_days"))
    g = g.withColumn("share", F.col("alpa_days") / F.col("school_days")).filter(F.col("share") >= threshold)
    return g.join(student_classes(people).select("person_id", "class_id"), "person_id", "left").select(
        "school_id", "person_id", "class_id", "school_days", "alpa_days", "share")


def attendance_streaks(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each student's longest and current run of consecutive school days present.

    School days are numbered per school; present days form islands of
    consecutive numbers (day number minus the present-day rank is constant
    inside an island).
    """
    school = Window.partitionBy("school_id")
    cal = calendar.withColumn("_n", F.row_number().over(school.orderBy("date"))).withColumn(
        "_last", F.max("_n").over(school))
    s = students(daily).select("school_id", "person_id", "date", "status").join(cal, ["school_id", "date"], "left")
    here = F.col("status").isin(*PRESENT) & F.col("_n").isNotNull()
    w = Window.partitionBy("school_id", "person_id").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    # days absent have no island, but keep people who were never present
    s = s.withColumn("_island", F.when(here, F.col("_n") - F.count(F.when(here, 1)).over(w)))
    isl = s.groupBy("school_id", "person_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start"), F.max("_n").alias("_end"),
        F.max("_last").alias("_last")).withColumn("_run", F.col("_island").isNotNull())
    out = isl.groupBy("school_id", "person_id").agg(
        F.max_by(F.struct("_len", "_start"), F.when(F.col("_run"), F.struct(
            F.col("_len"), F.negative(F.unix_date("_start"))))).alias("_best"),
        F.max(F.when(F.col("_run") & (F.col("_end") == F.col("_last")), F.col("_len"))).alias("_current"))
    return out.select("school_id", "person_id",
                      F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("longest_streak"),
                      F.col("_best._start").alias("streak_start"),
                      F.coalesce(F.col("_current"), F.lit(0)).cast("int").alias("current_streak"))


def approx_daily_attendees(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per school and day (HyperLogLog++), with the exact event count."""
    ev = events.filter(F.col("person_id").isNotNull())
    return ev.groupBy("school_id", "date").agg(
        F.approx_count_distinct(F.concat_ws("|", "person_id", "person_type"), rsd).cast("double")
        .alias("attendees_est"),
        F.count(F.lit(1)).alias("events"))


def approx_arrival_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile student arrival second-of-day per school, from a quantile sketch."""
    d = students(daily).filter(F.col("first_check_in").isNotNull()).withColumn(
        "_s", hms_to_seconds("first_check_in"))
    g = d.groupBy("school_id").agg(F.count(F.lit(1)).alias("days"),
                                   F.percentile_approx("_s", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("school_id", "days", F.col("_q")[0].cast("double").alias("p50_s"),
                    F.col("_q")[1].cast("double").alias("p90_s"))


def top_double_tappers(device_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` people per school with the most duplicate-scan flags."""
    flagged = device_events.filter(F.col("flagged_reason").contains(DUPLICATE_REASON))
    g = flagged.groupBy("school_id", "person_id", "person_type").agg(F.count(F.lit(1)).alias("flags"))
    w = Window.partitionBy("school_id").orderBy(F.desc("flags"), "person_id", "person_type")
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("school_id", "rank", "person_id", "person_type", "flags"))


def attendance_rollup_cube(daily: DataFrame, people: DataFrame) -> DataFrame:
    """Student attendance by school, week and grade with subtotals (a ROLLUP)."""
    d = (students(daily).join(student_classes(people).select("person_id", "grade"), "person_id", "left")
         .withColumn("week_start", week_start("date")))
    g = d.rollup("school_id", "week_start", "grade").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("status").isin(*PRESENT)).alias("present"),
        _count_if(F.col("status").isin(*EXCUSED)).alias("excused"),
        _count_if(F.col("status") == "Alpa").alias("alpa"))
    level = (F.when(F.col("_gid") == 0, "grade_week").when(F.col("_gid") == 1, "school_week")
             .when(F.col("_gid") == 3, "school").otherwise("all"))
    return g.select(level.alias("level"), "school_id", "grade", "week_start", "rows", "present", "excused",
                    "alpa")


def monthly_person_report(daily: DataFrame, rollup_daily: DataFrame, cutoff: str = "07:00:00") -> DataFrame:
    """Per person and month: days per status, anomalous days and minutes late."""
    anomaly = rollup_daily.select("school_id", "person_id", "person_type", "date", "has_anomaly")
    d = daily.join(anomaly, ["school_id", "person_id", "person_type", "date"], "left").withColumn(
        "month", F.trunc("date", "month"))
    late_s = hms_to_seconds("first_check_in") - hms_to_seconds(F.lit(cutoff))
    late_min = (F.signum(late_s) * F.floor(F.abs(late_s) / 60)).cast("bigint")
    g = d.groupBy("school_id", "person_id", "person_type", "month").agg(
        F.count(F.lit(1)).alias("days"), *_status_counts(),
        _count_if(F.col("has_anomaly")).alias("anomalous_days"),
        F.coalesce(F.sum(F.when(F.col("status") == "Terlambat", late_min)), F.lit(0)).cast("bigint")
        .alias("minutes_late"))
    return g


def time_on_site(daily: DataFrame) -> DataFrame:
    """Whole minutes from first check-in to last check-out, and whether the day is still open."""
    fi, lo = hms_to_seconds("first_check_in"), hms_to_seconds("last_check_out")
    minutes = F.when(fi.isNotNull() & lo.isNotNull() & (lo > fi), F.floor((lo - fi) / 60).cast("int"))
    return daily.select("school_id", "person_id", "person_type", "date", minutes.alias("minutes_on_site"),
                        (F.col("first_check_in").isNotNull() & F.col("last_check_out").isNull())
                        .alias("open_day"))


def request_outcome_summary(device_verdicts: DataFrame, teacher_verdicts: DataFrame) -> DataFrame:
    """Requests per channel, school, day, status and reason."""
    d = device_verdicts.select(F.lit("device").alias("channel"), "school_id", "recorded_at", "status", "reason")
    t = teacher_verdicts.select(F.lit("teacher").alias("channel"), "school_id", "recorded_at", "status",
                                "reason")
    u = d.unionByName(t).withColumn("date", F.to_date("recorded_at"))
    return u.groupBy("channel", "school_id", "date", "status", "reason").agg(F.count(F.lit(1)).alias("requests"))


def correction_review_stats(corrections: DataFrame) -> DataFrame:
    """Per school, table and review status: requests, targets, median review hours, contested targets."""
    c = corrections.withColumn("school_id", F.substring_index("source_id", "|", 1))
    per_target = c.groupBy("source_table", "source_id").agg(F.count(F.lit(1)).alias("_all"))
    c = c.join(per_target, ["source_table", "source_id"], "left")
    c = c.withColumn("_hours", F.when(F.col("reviewed_at").isNotNull(),
                                      F.timestamp_diff("SECOND", "created_at", "reviewed_at") / 3600.0))
    key = ["school_id", "source_table", "status"]
    g = c.groupBy(*key).agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("source_id").alias("targets"),
                            F.countDistinct(F.when(F.col("_all") > 1, F.col("source_id"))).alias("contested"))
    med = exact_median(c, key, "_hours", "median_review_h")
    return g.join(med, key, "left").select(*key, "requests", "targets", "median_review_h", "contested")


def enrollment_outcomes(verdicts: DataFrame) -> DataFrame:
    """Enrollment requests per school, day and verdict."""
    return verdicts.groupBy("school_id", "date", "verdict").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("person_id").alias("people"))


def teacher_gps_outliers(teacher_verdicts: DataFrame, min_checkins: int = 5, min_share: float = 0.5) -> DataFrame:
    """Teachers whose logged check-ins often fall outside the geofence."""
    t = teacher_verdicts.filter(F.col("status").isin("accepted", "accepted_with_flag"))
    key = ["school_id", "person_id"]
    g = t.groupBy(*key).agg(F.count(F.lit(1)).alias("checkins"),
                            _count_if(~F.col("gps_in_radius")).alias("outside"),
                            _count_if(~F.col("network_recognized")).alias("off_network"))
    g = g.withColumn("share_outside", F.col("outside") / F.col("checkins")).filter(
        (F.col("checkins") >= min_checkins) & (F.col("share_outside") >= min_share))
    med = exact_median(t.join(g.select(*key), key, "left_semi"), key, "distance_m", "median_distance_m")
    return g.join(med, key, "left").select(*key, "checkins", "outside", "off_network", "share_outside",
                                          "median_distance_m")


def teacher_network_usage(teacher_verdicts: DataFrame, networks: DataFrame) -> DataFrame:
    """Addresses teachers check in from, per school, and whether the school lists them."""
    t = teacher_verdicts.filter(F.col("status").isin("accepted", "accepted_with_flag"))
    g = t.groupBy("school_id", "client_ip").agg(
        F.count(F.lit(1)).alias("checkins"), F.countDistinct("person_id").alias("teachers"),
        F.bool_or("network_recognized").alias("recognized"))
    listed = networks.select("school_id", F.regexp_replace("ip_or_hostname", r"^\s+|\s+$", "").alias("client_ip")
                             ).distinct().withColumn("listed", F.lit(True))
    return g.join(listed, ["school_id", "client_ip"], "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False)))


def daily_status_lookup(keys: DataFrame, daily_late: DataFrame) -> DataFrame:
    """Daily status for many (person_id, person_type, date) keys at once; misses give null measures."""
    d = daily_late.select("person_id", "person_type", "date", "school_id", "status", "first_check_in",
                          "last_check_out", "primary_method", "has_anomaly")
    return keys.join(d, ["person_id", "person_type", "date"], "left")


def correction_keys(corrections: DataFrame) -> DataFrame:
    """Distinct (person_id, person_type, date) of daily correction requests."""
    parts = F.split(F.col("source_id"), r"\|")
    return (corrections.filter(F.col("source_table") == "attendance_daily")
            .select(parts[1].alias("person_id"), parts[2].alias("person_type"),
                    F.try_to_date(parts[3], "yyyy-MM-dd").alias("date")).distinct())


def school_day_summary(events: DataFrame, daily: DataFrame, period: DataFrame, exported: DataFrame) -> DataFrame:
    """What each school day holds: events, people by corrected status, lessons, corrections and exports.

    One row per school and date with events. Each input is counted on its own
    before the counts meet, so no row is multiplied.
    """
    day = ["school_id", "date"]
    statuses = [F.count_if(F.col("status") == s).alias(s.lower()) for s in ATTENDANCE_STATUSES]
    changed = F.count_if(F.col("corrections") > 0)
    sent = exported.select(F.split("source_id", r"\|")[0].alias("school_id"), "date", "source_table", "source_id")
    counts = [daily.groupBy(*day).agg(F.count("*").alias("people"), *statuses, changed.alias("_daily")),
              period.groupBy(*day).agg(F.count("*").alias("lesson_rows"), changed.alias("_lessons")),
              sent.distinct().groupBy(*day).agg(F.count("*").alias("exported"))]
    out = events.groupBy(*day).agg(F.count("*").alias("events"))
    for part in counts:
        out = out.join(part, day, "left")
    out = out.fillna(0).withColumn("corrected", F.col("_daily") + F.col("_lessons"))
    return out.select(*day, "events", "people", *[s.lower() for s in ATTENDANCE_STATUSES], "lesson_rows", "corrected",
                      "exported")
