"""The engine's jobs: each reads the tables under ``root`` and returns one result DataFrame.

Jobs that must persist something (the event log, the sealed log, enrolled
credentials, spent tokens, rewritten tables) write it under a fresh folder in
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import audit, checkin, enrollment, face, fraud, keys, loading, quality, reports, rollup, schedule
from rollcall.operators import corrections as corr
from rollcall.operators import devices as dev
from rollcall.operators.corrections import correction_audit, correction_patches
from rollcall.plans import base
from rollcall.sources import eventlog
from rollcall.sources.schemas import DAILY_COLUMNS, EVENT_LOG_COLUMNS, FULL_EVENT_LOG, PERIOD_COLUMNS
from rollcall.sources.tables import Tables, new_run_dir, shared_dir

AUDIT_START, AUDIT_END = "2026-08-03 00:00:00", "2026-08-08 00:00:00"


# ---------------------------------------------------------------- check-in routes
def device_checkin(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per device scan request."""
    return base.device_verdicts(spark, root).select(*checkin.DEVICE_CHECKIN_COLUMNS)


def teacher_checkin(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per teacher phone check-in."""
    return base.teacher_verdicts(spark, root).select(*checkin.TEACHER_CHECKIN_COLUMNS)


def event_log_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the date-partitioned event log (with payloads) and return it as stored."""
    path = new_run_dir(spark, "event_log")
    eventlog.append_events(spark, base.event_log(spark, root, with_payload=True), path, unique=True)
    return eventlog.read_event_log(spark, path).select(*EVENT_LOG_COLUMNS)


# ---------------------------------------------------------------- rollups
def attendance_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily table partitioned by date and return it."""
    path = new_run_dir(spark, "attendance_daily")
    eventlog.write_partitioned(base.daily(spark, root), path)
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def attendance_period_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Write the lesson table partitioned by date and return it."""
    path = new_run_dir(spark, "attendance_period")
    eventlog.write_partitioned(base.period(spark, root), path)
    return spark.read.parquet(path).select(*PERIOD_COLUMNS)


def late_status(spark: SparkSession, root: str) -> DataFrame:
    return base.late(spark, root).select(*rollup.LATE_STATUS_COLUMNS)


def absence_fill(spark: SparkSession, root: str) -> DataFrame:
    return base.filled_daily(spark, root).select(*rollup.ABSENCE_COLUMNS)


def lesson_absence_fill(spark: SparkSession, root: str) -> DataFrame:
    """Write the lesson table, absences included, partitioned by date and return it."""
    t = Tables(spark, root)
    ev = base.written_event_log(spark, root)
    late = base.late(spark, root, ev).filter(F.col("source_table") == "attendance_period")
    path = new_run_dir(spark, "attendance_period")
    eventlog.write_partitioned(rollup.lesson_absence_fill(late, ev, t.schedules_ref, t.people_ref, t.schools_ref), path)
    return spark.read.parquet(path).select(*rollup.PERIOD_KEY, "status", "first_check_in", "last_check_out",
                                           "total_events")


def daily_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lt = base.late(spark, root).filter(F.col("source_table") == "attendance_daily")
    return reports.daily_status_lookup(reports.correction_keys(t.attendance_correction_log), lt)


def correction_apply(spark: SparkSession, root: str) -> DataFrame:
    """Corrected rows that at least one approved correction changed; the audit is written beside."""
    t = Tables(spark, root)
    ev = base.written_event_log(spark, root)
    lt = base.late(spark, root, ev)
    daily = base.filled_daily(spark, root, ev)
    period = lt.filter(F.col("source_table") == "attendance_period")
    trail = correction_audit(daily, period, t.attendance_correction_log)
    trail.write.mode("overwrite").parquet(new_run_dir(spark, "correction_audit"))
    d = base.corrected_daily(spark, root, ev).withColumn("source_table", F.lit("attendance_daily"))
    p = base.corrected_period(spark, root, ev)
    cols = ["source_table", "source_id", "status", "first_check_in", "last_check_out", "corrections"]
    return d.select(*cols).unionByName(p.select(*cols)).filter(F.col("corrections") > 0)


def buffered_scan_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Propose earlier arrivals for scans uploaded late; the correction log with the proposals is written beside."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "buffered_corrections")
    ev = eventlog.staged(spark, base.event_log(spark, root), eventlog.child(out, "events"))
    daily = base.late(spark, root, ev).filter(F.col("source_table") == "attendance_daily")
    found = eventlog.staged(spark, corr.buffered_scan_corrections(
        daily, ev, dev.buffered_requests(t.device_requests, t.devices)), eventlog.child(out, "proposals"))
    log = t.attendance_correction_log
    log.unionByName(corr.new_requests(found, log, "buffered-scans", "reader was offline", EXPORT_AS_OF)).write.parquet(
        eventlog.child(out, "attendance_correction_log.parquet"))
    return found


# ---------------------------------------------------------------- timetable
def teacher_schedule_resolve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ev = checkin.teacher_events(base.teacher_verdicts(spark, root))
    return schedule.teacher_schedule_resolve(ev, t.schedules_ref)


def schedule_anomaly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return schedule.schedule_anomaly(base.device_event_log(spark, root), t.devices, t.people_ref)


def schedule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return schedule.schedule_overlaps(Tables(spark, root).schedules_ref)


def teaching_attendance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ev = base.written_event_log(spark, root)
    days = schedule.lesson_days(t.schedules_ref, rollup.school_calendar(ev))
    return schedule.teaching_attendance(days, base.daily(spark, root, ev))


def lesson_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ev = base.written_event_log(spark, root)
    days = schedule.lesson_days(t.schedules_ref, rollup.school_calendar(ev))
    return schedule.lesson_coverage(days, t.devices, t.people_ref, base.period(spark, root, ev))


# ---------------------------------------------------------------- reports
def daily_attendance_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_attendance_rate(base.corrected_daily(spark, root))


def class_attendance_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.class_attendance_weekly(base.corrected_daily(spark, root), Tables(spark, root).people_ref)


def chronic_absence(spark: SparkSession, root: str) -> DataFrame:
    return reports.chronic_absence(base.corrected_daily(spark, root), Tables(spark, root).people_ref)


def attendance_streaks(spark: SparkSession, root: str) -> DataFrame:
    ev = base.written_event_log(spark, root)
    return reports.attendance_streaks(base.filled_daily(spark, root, ev), rollup.school_calendar(ev))


def approx_daily_attendees(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_attendees(base.event_log(spark, root))


def approx_arrival_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_arrival_quantiles(base.daily(spark, root))


def top_double_tappers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_double_tappers(base.device_event_log(spark, root))


def attendance_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.attendance_rollup_cube(base.corrected_daily(spark, root), Tables(spark, root).people_ref)


def monthly_person_report(spark: SparkSession, root: str) -> DataFrame:
    ev = base.written_event_log(spark, root)
    return reports.monthly_person_report(base.corrected_daily(spark, root, ev), base.daily(spark, root, ev))


def time_on_site(spark: SparkSession, root: str) -> DataFrame:
    return reports.time_on_site(base.daily(spark, root))


def request_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.request_outcome_summary(base.device_verdicts(spark, root), base.teacher_verdicts(spark, root))


def correction_review_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.correction_review_stats(Tables(spark, root).attendance_correction_log)


def teacher_gps_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.teacher_gps_outliers(base.teacher_verdicts(spark, root))


def teacher_network_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.teacher_network_usage(base.teacher_verdicts(spark, root), Tables(spark, root).school_networks)


# ---------------------------------------------------------------- enrollment
def _enrollment_verdicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrollment.credential_enrollment(t.enrollment_requests, t.people_ref, t.credentials)


def credential_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Judge enrollments, append the enrolled credentials to a copy of the table, return the verdicts."""
    t = Tables(spark, root)
    verdicts = _enrollment_verdicts(spark, root)
    path = new_run_dir(spark, "credentials")
    t.credentials.unionByName(enrollment.enrolled_credentials(verdicts)).write.parquet(path)
    return verdicts.select(*enrollment.ENROLLMENT_COLUMNS)


def late_enrollment_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Credit scans of cards enrolled later; the correction log with the changed days as requests is written beside."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "late_enrollments")
    verdicts = eventlog.staged(spark, base.device_verdicts(spark, root), eventlog.child(out, "verdicts"))
    ev = eventlog.staged(spark, checkin.event_union(verdicts, base.teacher_verdicts(spark, root)).select(*EVENT_LOG_COLUMNS),
                         eventlog.child(out, "events"))
    found = eventlog.staged(spark, enrollment.late_enrollment_recovery(
        verdicts, _enrollment_verdicts(spark, root), ev, base.filled_daily(spark, root, ev)), eventlog.child(out, "recovered"))
    log, sides = t.attendance_correction_log, [F.struct(*[f"{side}_{f}" for f in corr.FIELDS]) for side in ("old", "new")]
    same = F.to_json(sides[0].cast("struct<a: string, b: string, c: string>")).eqNullSafe(
        F.to_json(sides[1].cast("struct<a: string, b: string, c: string>")))
    log.unionByName(corr.new_requests(found.filter(~same), log, "late-enrollments", "card was enrolled later", EXPORT_AS_OF,
                                      corr.FIELDS)).write.parquet(eventlog.child(out, "attendance_correction_log.parquet"))
    return found.drop("old_last_check_out").select(
        "source_id", "recovered", "old_status", "new_status", "old_first_check_in", "new_first_check_in", "new_last_check_out")


def enrollment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.functions.columns import wall_clock
    v = _enrollment_verdicts(spark, root).withColumn("date", F.to_date(wall_clock("received_at")))
    return reports.enrollment_outcomes(v)


# ---------------------------------------------------------------- faces
ERASURE_AS_OF = "2026-10-05 00:00:00"
NEW_FACE_MODEL = "face-v2"


def _templates(t: Tables) -> DataFrame:
    return t.face_vectors.filter(F.col("credential_id").isNotNull())


def _face_matches(t: Tables, scans: DataFrame) -> DataFrame:
    """Results of those valid face ``scans`` whose image has been looked at."""
    probes = t.face_vectors.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min_by(F.struct("model_version", "embedding", F.col("liveness_passed").alias("is_live")), "id").alias("p"))
    return face.face_match(scans.join(probes, "request_id").select("request_id", "school_id", "p.*"), _templates(t),
                           t.credentials)


def face_match(spark: SparkSession, root: str) -> DataFrame:
    """Who each face scan shows, with a confidence."""
    t = Tables(spark, root)
    return _face_matches(t, checkin.face_scans(t.device_requests, t.devices))


def duplicate_face_identities(spark: SparkSession, root: str) -> DataFrame:
    """People of one school whose enrolled faces look the same."""
    t = Tables(spark, root)
    return face.duplicate_face_identities(_templates(t), t.credentials)


def face_template_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Write the templates that may stay and report those to erase."""
    t = Tables(spark, root)
    gone = face.face_template_erasure(_templates(t), t.credentials, t.people_ref, ERASURE_AS_OF).filter(
        F.col("reason").isNotNull())
    _templates(t).join(gone.select(F.col("template_id").alias("id")), "id", "left_anti").write.parquet(
        new_run_dir(spark, "face_templates_kept"))
    return gone


def face_model_migration(spark: SparkSession, root: str) -> DataFrame:
    """Templates to carry over to the new face model, and who must be enrolled again."""
    t = Tables(spark, root)
    return face.face_model_migration(_templates(t), t.credentials, t.people_ref, NEW_FACE_MODEL)


def full_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Build the log of every recognised scan, faces included, and of scans that match nobody."""
    t = Tables(spark, root)
    verdicts = eventlog.staged(spark, base.device_verdicts(spark, root), new_run_dir(spark, "verdicts"))
    known = checkin.event_union(verdicts, base.teacher_verdicts(spark, root))
    faces = _face_matches(t, verdicts.filter(F.col("status") == "processing").select("request_id", "school_id"))
    others = checkin.unmatched_and_face_events(verdicts, faces, t.schedules_ref)
    path = new_run_dir(spark, "full_event_log")
    eventlog.append_events(spark, known.unionByName(others, allowMissingColumns=True), path, FULL_EVENT_LOG)
    return spark.read.schema(FULL_EVENT_LOG).parquet(path).select(
        *EVENT_LOG_COLUMNS[:8], "confidence_score", *EVENT_LOG_COLUMNS[8:])


# ---------------------------------------------------------------- data quality
def _cached_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: getattr(t, n) for n in quality.CHECKED_TABLES}


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_check(_cached_tables(spark, root))


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_key_check(_cached_tables(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    ev = eventlog.staged(spark, base.event_log(spark, root).select("id", "school_id", "device_id", "schedule_id"),
                         new_run_dir(spark, "events"))
    return quality.foreign_key_check(_cached_tables(spark, root), ev)


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str, as_of: str) -> DataFrame:
    """Write ``tables`` as the database declares them, and the rows it would refuse to a quarantine beside.

    Returns the refused rows' keys and reasons. Loading the same tables into
    ``out`` again writes the same files' content again.
    """
    verdicts, loaded = {}, {}
    run = new_run_dir(spark, "judged")
    for name in [n for n in loading.LOAD_ORDER if n in tables]:
        verdicts[name] = eventlog.staged(spark, loading.judged(tables[name], name, loaded), eventlog.child(run, name))
        good = verdicts[name].filter("refusal is null")
        loaded[name] = eventlog.staged(spark, loading.declared(good, name, as_of), eventlog.child(out, f"{name}.parquet"))
        verdicts[name].filter("refusal is not null").write.mode("overwrite").parquet(
            eventlog.child(eventlog.child(out, "quarantine"), f"{name}.parquet"))
    return loading.refused(verdicts)


def schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the cached tables, the event log and the rollups; return the rows that were refused."""
    out = new_run_dir(spark, "schema")
    ev = eventlog.staged(spark, base.event_log(spark, root, with_payload=True), new_run_dir(spark, "events"))
    return load_tables(spark, _cached_tables(spark, root) | {
        "attendance_events": ev, "attendance_daily": base.daily(spark, root, ev),
        "attendance_period": base.period(spark, root, ev)}, out, EXPORT_AS_OF)


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Write the surviving tables, then report per table what was removed, detached and kept."""
    out = new_run_dir(spark, "after_delete")
    ev = eventlog.staged(spark, base.event_log(spark, root, with_payload=True), eventlog.child(out, "events_before"))
    fates = quality.delete_cascade(_cached_tables(spark, root), ev)
    for name, (kept, _) in fates.items():
        kept.write.mode("overwrite").parquet(eventlog.child(out, f"{name}.parquet"))
    return quality.cascade_counts(fates)


def credential_hygiene(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.credential_hygiene(t.credentials, t.people_ref)


def shared_credential_hashes(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_credential_hashes(Tables(spark, root).credentials)


def credential_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.credential_coverage(t.people_ref, t.credentials)


# ---------------------------------------------------------------- audit
def event_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.event_audit(base.written_event_log(spark, root), AUDIT_START, AUDIT_END)


def latest_event(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_event(base.event_log(spark, root))


def repeat_checkin_flag(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeat_checkin_flag(base.event_log(spark, root))


def seal_event_log(spark: SparkSession, events: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the sealed copy of a log (events plus chain columns) and its chain heads."""
    eventlog.write_partitioned(audit.hash_chain_build(events), eventlog.child(path, "sealed"))
    sealed = spark.read.parquet(eventlog.child(path, "sealed"))
    audit.chain_heads(sealed).write.parquet(eventlog.child(path, "heads"))
    return sealed, spark.read.parquet(eventlog.child(path, "heads"))


def hash_chain_build(spark: SparkSession, root: str) -> DataFrame:
    sealed, _ = seal_event_log(spark, base.event_log(spark, root), new_run_dir(spark, "sealed_log"))
    return sealed.select("id", "school_id", "date", "seq", "prev_hash", "row_hash")


# ---------------------------------------------------------------- devices
def heartbeat_last_seen(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dev.heartbeat_last_seen(t.device_heartbeats, t.devices)


def gate_peak_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dev.gate_peak_load(t.device_requests, t.devices)


def device_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dev.device_clock_skew(t.device_requests, t.devices)


def buffered_uploads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dev.buffered_uploads(t.device_requests, t.devices)


def inactive_device_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dev.inactive_device_traffic(t.device_requests, t.device_heartbeats, t.devices)


# ---------------------------------------------------------------- fraud
def qr_scans(spark: SparkSession, root: str) -> DataFrame:
    """QR scans with a value, from requests whose device key and body are valid."""
    t = Tables(spark, root)
    d = checkin.resolve_device(checkin.decode_device_requests(t.device_requests), t.devices)
    return d.filter(F.col("key_reason").isNull() & F.col("body_ok") & (F.col("method") == "qr")
                    & (F.col("credential_value") != ""))


def qr_token_redeem(spark: SparkSession, root: str) -> DataFrame:
    """Judge token scans and write the token table with newly spent tokens marked."""
    t = Tables(spark, root)
    verdicts = fraud.qr_token_redeem(qr_scans(spark, root), t.qr_tokens)
    path = new_run_dir(spark, "qr_tokens")
    verdicts.write.parquet(eventlog.child(path, "verdicts"))
    verdicts = spark.read.parquet(eventlog.child(path, "verdicts"))
    fraud.spend_tokens(t.qr_tokens, verdicts).write.parquet(eventlog.child(path, "qr_tokens.parquet"))
    return verdicts


def presence_ticket_redeem(spark: SparkSession, root: str) -> DataFrame:
    """Judge the tickets of on-site verifiers, write them with the redeemed ones spent, and check teachers in."""
    t = Tables(spark, root)
    path = new_run_dir(spark, "presence_tickets")
    verdicts = eventlog.staged(spark, keys.presence_ticket_redeem(
        t.presented_tickets, base.teacher_verdicts(spark, root)), eventlog.child(path, "verdicts"))
    keys.spend_tickets(t.presented_tickets, verdicts).write.parquet(eventlog.child(path, "presence_tickets"))
    checked = keys.teacher_checkin_with_tickets(t.teacher_requests, t.schools_ref, t.school_networks, verdicts)
    return verdicts.join(checked.select("request_id", "status", "reason", "network_recognized"), "request_id", "left")


def device_key_asof(spark: SparkSession, root: str) -> DataFrame:
    """The signing key in force for each event that a device logged."""
    return keys.device_key_asof(base.device_event_log(spark, root), Tables(spark, root).device_keys)


def unenrolled_cards(spark: SparkSession, root: str) -> DataFrame:
    return fraud.unenrolled_cards(base.device_verdicts(spark, root), Tables(spark, root).credentials)


def buddy_scan_pairs(spark: SparkSession, root: str) -> DataFrame:
    scans = eventlog.staged(spark, base.device_event_log(spark, root), new_run_dir(spark, "events"))
    return fraud.buddy_scan_pairs(scans)


def buddy_groups(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    path = new_run_dir(spark, "buddy_pairs")
    buddy_scan_pairs(spark, root).write.parquet(path)
    return fraud.buddy_groups(spark.read.parquet(path))


def correction_patch_table(spark: SparkSession, root: str) -> DataFrame:
    return correction_patches(Tables(spark, root).attendance_correction_log)


# ---------------------------------------------------------------- incremental batches
UPSERT_SPLIT = "2026-09-01T00:00:00+07:00"  # midnight starting 1 September on Asia/Jakarta wall clock


def aggregate_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Two incremental runs into the event log and daily table.

    Run 1 takes the requests received before the split, run 2 all later
    ones. Run 2 sees the events of run 1 for its repeat-scan flags, adds its own
    events to the stored sums and rewrites only the daily partitions it touches.
    """
    from rollcall.streaming.incremental import EventLogWriter, daily_hook
    t = Tables(spark, root)
    base_dir = new_run_dir(spark, "upsert")
    log_path, daily_path = eventlog.child(base_dir, "events"), eventlog.child(base_dir, "daily")
    writer = EventLogWriter(root, log_path, [daily_hook(log_path, daily_path, eventlog.child(base_dir, "sums"))])
    first = F.col("received_at") < F.lit(UPSERT_SPLIT).cast("timestamp")
    rest = ~first
    writer.apply(spark, t.device_requests.filter(first), t.teacher_requests.filter(first), 1)
    writer.apply(spark, t.device_requests.filter(rest), t.teacher_requests.filter(rest), 2)
    from rollcall.streaming.streams import read_derived
    return read_derived(spark, daily_path).select(*DAILY_COLUMNS)


# ---------------------------------------------------------------- export
EXPORT_AS_OF = "2026-10-05 00:00:00"
ANSWERS_AS_OF = "2026-10-06 00:00:00"


def export_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Corrected daily and lesson rows, routed to their target tables."""
    from rollcall.operators import export
    ev = base.written_event_log(spark, root)
    return export.route(export.export_rows(base.corrected_daily(spark, root, ev),
                                           base.corrected_period(spark, root, ev)))


def run_export(spark: SparkSession, rows: DataFrame, out_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Export the pending rows: write them per target table and date, log them as pending.

    A row exported again replaces its earlier version. Dates whose checksum is
    that of the last run are not compared row by row. Returns the rows exported
    by this run; a second run without changes finds nothing pending. A run that
    dies is made good by the next one.
    """
    from rollcall.operators import export
    at = {name: eventlog.child(out_dir, name) for name in ("sync_log", "exported", "checksums")}
    run = new_run_dir(spark, "export-batch")
    rows = eventlog.staged(spark, rows, eventlog.child(run, "rows"))
    log = spark.read.parquet(at["sync_log"]) if eventlog.table_exists(spark, at["sync_log"]) else None
    asked = rows
    if log is not None and eventlog.table_exists(spark, eventlog.child(at["checksums"], "_SUCCESS")):
        asked = eventlog.staged(spark, export.worth_comparing(rows, spark.read.parquet(at["checksums"]), log),
                                eventlog.child(run, "asked"))
        if asked.isEmpty():
            return asked
    pending = eventlog.staged(spark, export.sync_pending(asked, log), eventlog.child(run, "pending"))
    routed = pending.filter(F.col("target_table").isNotNull())
    current = routed
    if eventlog.table_exists(spark, at["exported"]):
        touched = routed.select("target_table", "date").distinct()
        others = spark.read.schema(routed.schema).parquet(at["exported"]).join(
            touched, ["target_table", "date"], "left_semi").join(routed, ["source_table", "source_id"], "left_anti")
        current = eventlog.staged(spark, routed.unionByName(others), eventlog.child(run, "current"))
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("target_table", "date")
     .parquet(at["exported"]))
    export.sync_records(routed, as_of).write.mode("append").partitionBy("status").parquet(at["sync_log"])
    export.date_checksums(rows).write.mode("overwrite").parquet(at["checksums"])
    return pending


def sync_export(spark: SparkSession, root: str) -> DataFrame:
    """Route every pending attendance row; a second run over unchanged rows exports nothing."""
    out = new_run_dir(spark, "sync")
    rows = eventlog.staged(spark, export_candidates(spark, root), eventlog.child(out, "candidates"))
    first = run_export(spark, rows, out)
    run_export(spark, rows, out)
    return first.select("source_table", "source_id", "target_table", "date", "status")


def export_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Send again what failed or was corrected since, replace it in the target tables and log the attempts."""
    from rollcall.operators import export
    t = Tables(spark, root)
    out = new_run_dir(spark, "catch_up")
    ev = eventlog.staged(spark, base.event_log(spark, root), eventlog.child(out, "events"))
    lessons = base.late(spark, root, ev).filter(F.col("source_table") == "attendance_period")
    sent = export.route(export.export_rows(base.filled_daily(spark, root, ev), lessons))
    now = export.route(export.export_rows(base.corrected_daily(spark, root, ev), base.corrected_period(spark, root, ev)))
    routed = F.col("target_table").isNotNull()
    due = eventlog.staged(spark, export.due_exports(now.filter(routed), sent, t.export_outcomes),
                          eventlog.child(out, "due"))
    export.target_rows(sent.filter(routed), t.export_outcomes, due).write.partitionBy("target_table").parquet(
        eventlog.child(out, "exported"))
    export.sync_records(due, EXPORT_AS_OF).write.parquet(eventlog.child(out, "sync_log"))
    return due.select("source_table", "source_id", "target_table", "reason", *export.EXPORT_FIELDS)


def sync_log_record(spark: SparkSession, root: str) -> DataFrame:
    """Log all exports and the main system's answers to them; return the latest state of each exported row."""
    from rollcall.operators import export
    out = new_run_dir(spark, "sync_log")
    rows = export_candidates(spark, root).filter(F.col("target_table").isNotNull())
    sent = eventlog.staged(spark, export.sync_records(rows, EXPORT_AS_OF), eventlog.child(out, "sent"))
    answers = export.sync_log_record(sent, Tables(spark, root).export_outcomes, ANSWERS_AS_OF)
    log = eventlog.staged(spark, sent.unionByName(answers), eventlog.child(out, "log"))
    return export.sync_state(log).drop("row_hash")


# ---------------------------------------------------------------- the whole day
def close_school_days(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Log, roll up, correct, seal and export all school days into ``out``; one summary row per school and day.

    The event log, the exported rows and the sync log in ``out`` only grow by
    what they lack, so a second run adds nothing. Derived tables go to a fresh
    folder of each run.
    """
    from rollcall.operators import export
    t = Tables(spark, root)
    log_path, run = eventlog.child(out, "events"), new_run_dir(spark, "day_close_tables")
    eventlog.append_events(spark, base.event_log(spark, root, with_payload=True), log_path, unique=True)
    ev = eventlog.read_event_log(spark, log_path).select(*EVENT_LOG_COLUMNS)
    filled = eventlog.staged(spark, base.filled_daily(spark, root, ev), eventlog.child(run, "daily_before"))
    lessons = eventlog.staged(spark, base.late(spark, root, ev).filter(F.col("source_table") == "attendance_period"),
                              eventlog.child(run, "lessons_before"))
    changes = t.attendance_correction_log
    correction_audit(filled, lessons, changes).write.parquet(eventlog.child(run, "correction_audit"))
    tables = {}
    for name, rows in (("attendance_daily", corr.apply_to_daily(filled, changes)),
                       ("attendance_period", corr.apply_to_period(lessons, changes))):
        eventlog.write_partitioned(rows, eventlog.child(run, name))
        tables[name] = spark.read.schema(rows.schema).parquet(eventlog.child(run, name))
    seal_event_log(spark, ev, run)
    sent = run_export(spark, export.route(export.export_rows(*tables.values())), out)
    exported = spark.read.schema(sent.schema).parquet(eventlog.child(out, "exported"))
    return reports.school_day_summary(ev, *tables.values(), exported)


def school_day_close(spark: SparkSession, root: str) -> DataFrame:
    """Close every school day from the raw requests to the export."""
    return close_school_days(spark, root, new_run_dir(spark, "day_close"))
