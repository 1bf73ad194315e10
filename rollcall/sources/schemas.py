"""Declared schemas of every table and request log the engine reads or writes.

Reading with a declared schema (never inference) keeps types stable across
files and lets Parquet prune columns. Times of day are ``HH:mm:ss`` strings;
wall-clock times are ``timestamp_ntz``; request arrival is a UTC ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, B, I, L = T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType()
NTZ, TS, D = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


CLAIMS = _struct(("user_id", S, True), ("school_id", S, True), ("role", S, True), ("exp", L, True))

SCHEMAS: dict[str, T.StructType] = {
    "schools_ref": _struct(
        ("school_id", S, False), ("name", S, False), ("latitude", T.DecimalType(10, 7), False),
        ("longitude", T.DecimalType(10, 7), False), ("geofence_radius_meters", I, False),
        ("is_active", B, False), ("synced_at", NTZ, False)),
    "people_ref": _struct(
        ("person_id", S, False), ("school_id", S, False), ("person_type", S, False),
        ("full_name", S, False), ("class_id", S, True), ("grade", S, True),
        ("is_active", B, False), ("synced_at", NTZ, False)),
    "schedules_ref": _struct(
        ("schedule_id", S, False), ("school_id", S, False), ("class_id", S, False),
        ("subject_name", S, False), ("teacher_id", S, False), ("day_of_week", T.ShortType(), False),
        ("start_time", S, False), ("end_time", S, False), ("is_active", B, False),
        ("synced_at", NTZ, False)),
    "school_networks": _struct(
        ("id", S, False), ("school_id", S, False), ("label", S, False), ("ip_or_hostname", S, False),
        ("is_dynamic", B, False), ("requires_local_verifier", B, False), ("is_active", B, False),
        ("created_at", NTZ, False), ("updated_at", NTZ, False)),
    "devices": _struct(
        ("id", S, False), ("school_id", S, False), ("device_code", S, False), ("name", S, False),
        ("device_type", S, False), ("location", S, True), ("default_class_id", S, True),
        ("ip_address", S, True), ("api_key_hash", S, True), ("last_seen_at", NTZ, True),
        ("is_active", B, False), ("created_at", NTZ, False), ("updated_at", NTZ, False)),
    "credentials": _struct(
        ("id", S, False), ("school_id", S, False), ("person_id", S, False), ("person_type", S, False),
        ("method", S, False), ("credential_hash", S, True), ("is_active", B, False),
        ("enrolled_at", NTZ, False), ("revoked_at", NTZ, True)),
    "face_templates": _struct(
        ("id", S, False), ("credential_id", S, False), ("embedding_encrypted", T.BinaryType(), False),
        ("model_version", S, False), ("quality_score", T.DecimalType(5, 2), True),
        ("created_at", NTZ, False)),
    "face_vectors": _struct(
        ("id", S, False), ("credential_id", S, True), ("request_id", L, True),
        ("embedding", T.ArrayType(T.FloatType()), True), ("model_version", S, False),
        ("quality_score", T.DecimalType(5, 2), True), ("liveness_passed", B, True), ("created_at", NTZ, True)),
    "export_outcomes": _struct(
        ("attempt_id", L, False), ("source_table", S, False), ("source_id", S, False),
        ("attempted_at", NTZ, False), ("succeeded", B, False), ("error_message", S, True)),
    "qr_tokens": _struct(
        ("id", S, False), ("device_id", S, False), ("token", S, False), ("valid_from", NTZ, False),
        ("valid_until", NTZ, False), ("used_at", NTZ, True), ("used_by_event_id", L, True)),
    "attendance_correction_log": _struct(
        ("id", S, False), ("source_table", S, False), ("source_id", S, False),
        ("requested_by", S, False), ("reason", S, False), ("data_lama", S, False),
        ("data_baru", S, False), ("status", S, False), ("reviewed_by", S, True),
        ("reviewed_at", NTZ, True), ("created_at", NTZ, False)),
    "device_keys": _struct(
        ("id", S, False), ("device_id", S, False), ("public_key", S, False), ("algorithm", S, False),
        ("is_active", B, False), ("registered_at", NTZ, False), ("revoked_at", NTZ, True)),
    "presented_tickets": _struct(
        ("request_id", L, False), ("verifier_id", S, False), ("verifier_school_id", S, False),
        ("verifier_is_active", B, False), ("nonce", S, False), ("issued_at", NTZ, True), ("expires_at", NTZ, True),
        ("used_at", NTZ, True)),
    "local_verifiers": _struct(
        ("id", S, False), ("school_id", S, False), ("internal_hostname", S, False),
        ("public_key", S, False), ("algorithm", S, False), ("is_active", B, False),
        ("last_heartbeat_at", NTZ, True), ("created_at", NTZ, False)),
    "presence_tickets": _struct(
        ("id", S, False), ("verifier_id", S, False), ("nonce", S, False), ("signature", S, False),
        ("issued_at", NTZ, False), ("expires_at", NTZ, False), ("used_at", NTZ, True),
        ("used_by_event_id", L, True)),
    # request logs, as received by the gateway
    "device_requests": _struct(
        ("request_id", L, False), ("received_at", TS, False), ("device_key", S, True), ("body", S, True)),
    "teacher_requests": _struct(
        ("request_id", L, False), ("received_at", TS, False), ("claims", CLAIMS, True),
        ("x_forwarded_for", S, True), ("remote_addr", S, True), ("body", S, True)),
    "enrollment_requests": _struct(
        ("request_id", L, False), ("received_at", TS, False), ("claims", CLAIMS, True),
        ("person_id", S, True), ("person_type", S, True), ("method", S, True),
        ("credential_value", S, True)),
    "device_heartbeats": _struct(
        ("request_id", L, False), ("received_at", TS, False), ("device_key", S, True)),
}

# The attendance event log as stored: one row per accepted or flagged check-in.
EVENT_LOG = _struct(
    ("id", L, False), ("school_id", S, True), ("device_id", S, True), ("schedule_id", S, True),
    ("person_id", S, True), ("person_type", S, True), ("method", S, True), ("event_type", S, True),
    ("is_valid", B, True), ("flagged_reason", S, True), ("raw_payload", S, True),
    ("recorded_at", NTZ, True), ("date", D, True))

_ROLLUP = [("person_id", S, False), ("person_type", S, False), ("date", D, False), ("first_check_in", S, True),
           ("last_check_out", S, True), ("status", S, False), ("primary_method", S, True), ("total_events", I, False),
           ("has_anomaly", B, False), ("updated_at", NTZ, False)]

# The tables that the engine fills, as the database declares them.
FILLED_TABLES: dict[str, T.StructType] = {
    "attendance_events": _struct(
        ("id", L, False), ("school_id", S, False), ("device_id", S, True), ("schedule_id", S, True), ("person_id", S, True),
        ("person_type", S, True), ("method", S, False), ("event_type", S, False), ("confidence_score", T.DecimalType(5, 2), True),
        ("is_valid", B, False), ("flagged_reason", S, True), ("raw_payload", S, True), ("recorded_at", NTZ, False)),
    "attendance_daily": _struct(("id", S, False), ("school_id", S, False), *_ROLLUP),
    "attendance_period": _struct(("id", S, False), ("school_id", S, False), ("schedule_id", S, False), *_ROLLUP),
    "sync_log": _struct(
        ("id", L, False), ("source_table", S, False), ("source_id", S, False), ("target_table", S, False),
        ("status", S, False), ("error_message", S, True), ("attempted_at", NTZ, True), ("synced_at", NTZ, True),
        ("created_at", NTZ, False)),
}

# What a column holds if a row doesn't name it, where that isn't null.
DEFAULTS = {"geofence_radius_meters": 150, "is_active": True, "is_dynamic": False, "requires_local_verifier": False,
            "is_valid": True, "total_events": 0, "has_anomaly": False, "algorithm": "ed25519"}
STATUS_DEFAULTS = {"attendance_daily": "Hadir", "attendance_period": "Hadir", "sync_log": "pending",
                   "attendance_correction_log": "pending"}
# Columns that default to the time at which a row is written, in tables where they can't be null.
TIME_DEFAULTS = ["synced_at", "created_at", "updated_at", "enrolled_at", "registered_at", "recorded_at", "issued_at"]

# The log with face scans and scans of nobody known, which carry a confidence score.
FULL_EVENT_LOG = T.StructType([*EVENT_LOG.fields, T.StructField("confidence_score", T.DoubleType())])

EVENT_LOG_COLUMNS = ["id", "school_id", "device_id", "schedule_id", "person_id", "person_type",
                     "method", "event_type", "is_valid", "flagged_reason", "recorded_at", "date"]

DAILY_COLUMNS = ["school_id", "person_id", "person_type", "date", "first_check_in",
                 "last_check_out", "status", "primary_method", "total_events", "has_anomaly"]

#: Sums of the events of one log file, from which daily rows are merged.
DAILY_SUMS = _struct(
    ("source", S, False), ("school_id", S, True), ("person_id", S, True), ("person_type", S, True),
    ("first_in", _struct(("recorded_at", NTZ, True), ("id", L, True), ("method", S, True)), True),
    ("last_out", NTZ, True), ("events", L, False), ("flagged", B, True), ("date", D, True))

PERIOD_COLUMNS = ["school_id", "schedule_id", "person_id", "person_type", "date", "first_check_in",
                  "last_check_out", "status", "primary_method", "total_events", "has_anomaly"]

# Allowed values the database schema declares (CHECK ... IN constraints).
PERSON_TYPES = ["student", "teacher", "staff"]
DEVICE_TYPES = ["face_camera", "rfid_reader", "qr_scanner", "hybrid", "manual_kiosk"]
EVENT_METHODS = ["rfid", "qr", "face", "fingerprint", "manual"]
EVENT_TYPES = ["check_in", "check_out", "unknown"]
ATTENDANCE_STATUSES = ["Hadir", "Terlambat", "Sakit", "Izin", "Alpa"]
SOURCE_TABLES = ["attendance_daily", "attendance_period"]
SYNC_STATUSES = ["pending", "success", "failed"]
CORRECTION_STATUSES = ["pending", "approved", "rejected"]

# Methods and event types a device may send (the gateway's request validation).
DEVICE_METHODS = ["rfid", "qr", "face"]
CHECKIN_EVENT_TYPES = ["check_in", "check_out"]
