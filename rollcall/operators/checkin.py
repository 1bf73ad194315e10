"""The two check-in routes as lazy DataFrame plans.

Device route: resolve the device from its key, validate the body, match the
credential, flag rapid repeat scans and tag the running lesson. Teacher route:
gate on the token claims, validate the body, then geofence and school-network
checks that flag but never reject. Each request gets exactly one verdict row;
validation never drops a row.

Dimension lookups are made unique on their join key before joining, so a
left join can never fan a request out into several rows. Joins carry no
broadcast hints: the optimizer (and adaptive execution at run time) broadcasts
a dimension only when its measured size is under the session threshold and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import bodies
from rollcall.functions.columns import (blank, client_ip, haversine_m, hms_of, iso_weekday,
                                        join_reasons, second_of_day, sha256_hex, wall_clock)
from rollcall.sources.schemas import CHECKIN_EVENT_TYPES, DEVICE_METHODS

DUPLICATE_WINDOW_S = 5
DUPLICATE_REASON = "duplicate_scan_within_5s"
PERSON_KEY = ["person_id", "person_type", "method"]
#: Rows that belong to no class are dealt out to so many groups when lessons are looked up.
KEYLESS_PARTS = 10_000


# ---------------------------------------------------------------- lookups
def device_lookup(devices: DataFrame) -> DataFrame:
    """Active devices by key hash; the smallest device id wins a shared hash."""
    return (devices.filter(F.col("is_active") & F.col("api_key_hash").isNotNull())
            .groupBy("api_key_hash")
            .agg(F.min_by(F.struct(F.col("id").alias("device_id"), "school_id", "default_class_id"),
                          F.col("id")).alias("d"))
            .select(F.col("api_key_hash").alias("key_hash"), "d.*"))


def resolve_device(requests: DataFrame, devices: DataFrame, key_col: str = "device_key") -> DataFrame:
    """Add ``key_reason`` (missing/invalid device key), ``device_id``, ``school_id``, ``default_class_id``."""
    keyed = requests.withColumn(
        "key_hash", F.when(~blank(key_col), sha256_hex(key_col)))
    out = keyed.join(device_lookup(devices), "key_hash", "left")
    return out.withColumn(
        "key_reason",
        F.when(blank(key_col), F.lit("missing_device_key"))
         .when(F.col("device_id").isNull(), F.lit("invalid_device_key"))).drop("key_hash")


def credential_lookup(credentials: DataFrame) -> DataFrame:
    """Active card and QR credentials by (school, method, hash); the smallest id wins a clash."""
    return (credentials.filter(F.col("is_active") & F.col("credential_hash").isNotNull())
            .groupBy("school_id", "method", "credential_hash")
            .agg(F.min_by(F.struct("person_id", "person_type"), F.col("id")).alias("p"))
            .select("school_id", "method", "credential_hash", "p.*"))


def person_names(people: DataFrame) -> DataFrame:
    """One full name per (person_id, person_type); repeated rows are copies."""
    return people.groupBy("person_id", "person_type").agg(F.min("full_name").alias("full_name"))


def lesson_slots(schedules: DataFrame, key: str) -> DataFrame:
    """Active weekly lesson slots grouped per (key, ISO weekday) as a small array.

    Slots are kept as second-of-day bounds so matching an event is a filter
    over a short array after one equi-join, never a fan-out join.
    """
    from rollcall.functions.columns import hms_to_seconds
    return (schedules.filter(F.col("is_active"))
            .select(F.col(key).alias("slot_key"), F.col("day_of_week").cast("int").alias("slot_dow"),
                    F.struct(F.col("schedule_id").alias("id"),
                             hms_to_seconds("start_time").alias("s"),
                             hms_to_seconds("end_time").alias("e")).alias("slot"))
            .groupBy("slot_key", "slot_dow").agg(F.collect_list("slot").alias("slots")))


def resolve_lesson(events: DataFrame, schedules: DataFrame, event_key: str, slot_key: str,
                   ts: str = "recorded_at", out: str = "schedule_id") -> DataFrame:
    """Tag each row with the smallest active lesson of ``event_key`` running at ``ts``.

    A lesson runs when its ISO weekday matches and ``start <= time <= end``;
    a lesson whose end is before its start never matches. Rows without a key
    are never matched. Gates have none, so these are most rows: they are spread
    by time, or one task would get all those of a weekday.
    """
    slots = lesson_slots(schedules, slot_key)
    keyless = F.col(event_key).isNull()
    tagged = events.withColumn("_sod", second_of_day(ts)).withColumn("_key", F.coalesce(event_key, F.lit(""))).withColumn(
        "_dow", F.when(keyless, -1 - F.pmod(F.hash(ts), F.lit(KEYLESS_PARTS))).otherwise(iso_weekday(ts)))
    joined = tagged.join(slots, (F.col("_key") == F.col("slot_key")) & (F.col("_dow") == F.col("slot_dow")), "left")
    hits = F.filter("slots", lambda s: (s["s"] <= F.col("_sod")) & (F.col("_sod") <= s["e"]))
    return (joined.withColumn(out, F.when(~keyless, F.array_min(F.transform(hits, lambda s: s["id"]))))
            .drop("_key", "_dow", "_sod", "slot_key", "slot_dow", "slots"))


# ---------------------------------------------------------------- device route
def decode_device_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct request with typed body fields and its wall-clock time.

    The body is parsed before anything shuffles, and only the fields the route
    needs leave this step: images are reduced to a presence flag and the raw
    card value is kept only until it is hashed.
    """
    v = bodies.parse_body("body")
    parsed = (requests.select("request_id", "received_at", "device_key", v.alias("_v"))
              .select("request_id", "received_at", "device_key",
                      bodies.device_body_valid(F.col("_v")).alias("body_ok"),
                      bodies.text_field(F.col("_v"), "method").alias("method"),
                      bodies.text_field(F.col("_v"), "event_type").alias("event_type"),
                      bodies.text_field(F.col("_v"), "credential_value").alias("credential_value"),
                      (bodies.text_field(F.col("_v"), "image_base64") != "").alias("has_image"),
                      bodies.text_field(F.col("_v"), "client_timestamp").alias("client_timestamp")))
    if dedupe:
        parsed = parsed.dropDuplicates(["request_id"])
    return parsed.withColumn("recorded_at", wall_clock("received_at"))


def checked_requests(requests: DataFrame, devices: DataFrame, dedupe: bool = True) -> DataFrame:
    """Requests with their device, ``reason`` if key or body rejects them, and ``credential_hash`` of cards to look up."""
    d = resolve_device(decode_device_requests(requests, dedupe), devices)
    reason = (F.when(F.col("key_reason").isNotNull(), F.col("key_reason"))
              .when(~F.col("body_ok"), F.lit("invalid_body"))
              .when(~F.col("method").isin(*DEVICE_METHODS), F.lit("invalid_method"))
              .when(~F.col("event_type").isin(*CHECKIN_EVENT_TYPES), F.lit("invalid_event_type"))
              .when((F.col("method") == "face") & ~F.col("has_image"), F.lit("missing_image")))
    d = d.withColumn("reason", reason)
    face_ok = F.col("reason").isNull() & (F.col("method") == "face")
    d = d.withColumn("reason", F.when(
        F.col("reason").isNull() & ~face_ok & (F.col("credential_value") == ""),
        F.lit("missing_credential")).otherwise(F.col("reason")))
    lookup_needed = F.col("reason").isNull() & ~face_ok
    return d.withColumn("credential_hash", F.when(lookup_needed, sha256_hex("credential_value")))


def device_prechecks(requests: DataFrame, devices: DataFrame, credentials: DataFrame,
                     dedupe: bool = True) -> DataFrame:
    """Everything of the device route except the repeat-scan flag, lesson and name.

    Adds ``reason`` for rejected rows, ``status`` (rejected, processing or
    null for rows still to be judged) and the matched person.
    """
    d = checked_requests(requests, devices, dedupe)
    lookup_needed = F.col("credential_hash").isNotNull()
    m = d.join(credential_lookup(credentials), ["school_id", "method", "credential_hash"], "left")
    m = m.withColumn("reason", F.when(lookup_needed & F.col("person_id").isNull(),
                                      F.lit("credential_not_found")).otherwise(F.col("reason")))
    status = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
              .when(F.col("method") == "face", F.lit("processing")))
    known_body = F.col("key_reason").isNull() & F.col("body_ok")
    return m.select(
        "request_id", "received_at", "recorded_at", status.alias("status"), "reason", "device_id",
        "school_id", "default_class_id", "person_id", "person_type",
        F.when(known_body, F.col("method")).alias("method"),
        F.when(known_body, F.col("event_type")).alias("event_type"),
        F.when(known_body, F.col("client_timestamp")).alias("client_timestamp"), "credential_hash")


def recognised_scans(requests: DataFrame, devices: DataFrame, credentials: DataFrame) -> DataFrame:
    """The scans of ``device_prechecks`` that are still to be judged, redelivered copies included.

    Requests that can't get into the log are left out before any row moves.
    """
    known = checked_requests(requests, devices, dedupe=False).join(
        credential_lookup(credentials), ["school_id", "method", "credential_hash"])
    return known.filter(F.col("person_id").isNotNull()).select(
        "request_id", "recorded_at", "device_id", "school_id", "default_class_id", "person_id", "person_type", "method",
        "event_type", "client_timestamp")


def face_scans(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """``request_id`` and ``school_id`` of the valid face scans, which ``device_checkin`` leaves processing.

    Only these two columns of these scans are moved, to drop redelivered copies.
    """
    valid = checked_requests(requests, devices, dedupe=False).filter(F.col("reason").isNull() & (F.col("method") == "face"))
    return valid.select("request_id", "school_id").dropDuplicates(["request_id"])


def flag_repeat_scans(scans: DataFrame, history: DataFrame | None = None,
                      window_s: int = DUPLICATE_WINDOW_S, keep_history: bool = False) -> DataFrame:
    """Mark scans whose previous scan of the same person and method is under ``window_s`` old.

    Order is ``(recorded_at, request_id)``; a flagged scan still counts as the
    previous one. Rows are windowed per person key *and local date*, so one
    busy card never lands in a single task; the last scans of a day also go to
    the next day, where the first ones may repeat them. Redelivered copies of a
    scan follow each other in this order, and only the first is kept.
    ``history`` optionally supplies earlier logged scans (same columns) that
    count as previous scans; they are returned too (with ``_new`` false) only
    when ``keep_history`` is set.
    """
    base = scans.withColumn("_new", F.lit(True))
    if history is not None:
        base = base.unionByName(history.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    own_day = F.to_date("recorded_at")
    base = base.withColumn("_day", F.explode_outer(F.sequence(
        own_day, F.to_date(F.timestamp_add("SECOND", F.lit(window_s), F.col("recorded_at"))))))
    w = Window.partitionBy(*PERSON_KEY, "_day").orderBy("recorded_at", "request_id", "_new")
    gap = F.timestamp_diff("SECOND", F.lag("recorded_at").over(w), F.col("recorded_at"))
    copy = F.coalesce(F.lag("request_id").over(w) == F.col("request_id"), F.lit(False))
    out = base.withColumn("is_repeat", F.coalesce(gap < window_s, F.lit(False))).withColumn("_copy", copy).filter(
        F.col("_day").eqNullSafe(own_day) & ~F.col("_copy")).drop("_day", "_copy")
    return out if keep_history else out.filter("_new").drop("_new")


def device_checkin(requests: DataFrame, devices: DataFrame, credentials: DataFrame,
                   people: DataFrame, schedules: DataFrame,
                   history: DataFrame | None = None) -> DataFrame:
    """One verdict per distinct device request.

    ``history`` holds already logged device scans (``request_id``,
    ``recorded_at``, ``person_id``, ``person_type``, ``method``) from earlier
    batches so that the repeat-scan rule sees across batch boundaries.
    """
    pre = device_prechecks(requests, devices, credentials)
    judged = pre.filter(F.col("status").isNull())
    rest = pre.filter(F.col("status").isNotNull())
    flagged = finish_scans(flag_repeat_scans(judged, history), people, schedules)
    rest = (rest.withColumn("schedule_id", F.lit(None).cast("string"))
            .withColumn("person_name", F.lit(None).cast("string")))
    extra = ["default_class_id", "client_timestamp", "received_at", "credential_hash"]
    return flagged.select(*DEVICE_CHECKIN_COLUMNS, *extra).unionByName(
        rest.select(*DEVICE_CHECKIN_COLUMNS, *extra))


def finish_scans(flagged: DataFrame, people: DataFrame, schedules: DataFrame) -> DataFrame:
    """Status and reason from the repeat flag, then the running lesson and the person's name."""
    flagged = flagged.withColumn(
        "status", F.when(F.col("is_repeat"), F.lit("accepted_with_flag")).otherwise(F.lit("accepted"))
    ).withColumn("reason", F.when(F.col("is_repeat"), F.lit(DUPLICATE_REASON))).drop("is_repeat")
    flagged = resolve_lesson(flagged, schedules, "default_class_id", "class_id")
    return flagged.join(person_names(people), ["person_id", "person_type"], "left").withColumn(
        "person_name", F.coalesce(F.col("full_name"), F.lit(""))).drop("full_name")


DEVICE_CHECKIN_COLUMNS = ["request_id", "status", "reason", "device_id", "school_id", "person_id",
                          "person_type", "person_name", "method", "event_type", "schedule_id",
                          "recorded_at"]


# ---------------------------------------------------------------- teacher route
def claims_reason(claims: str = "claims", received_at: str = "received_at", role: str | None = None):
    """Token gate over already verified claims: missing_token, invalid_token, forbidden."""
    c = F.col(claims)
    r = (F.when(c.isNull() | blank(c["user_id"]), F.lit("missing_token"))
         .when(c["exp"].isNull() | (c["exp"] <= F.unix_seconds(F.col(received_at))), F.lit("invalid_token")))
    if role is not None:
        r = r.when(F.coalesce(c["role"], F.lit("")) != role, F.lit("forbidden"))
    return r


def network_allow_list(networks: DataFrame) -> DataFrame:
    """Distinct addresses of active school networks that need no on-site verifier."""
    return (networks.filter(F.col("is_active") & ~F.col("requires_local_verifier"))
            .select("school_id", F.col("ip_or_hostname").alias("client_ip"))
            .distinct().withColumn("network_recognized", F.lit(True)))


def teacher_checkin(requests: DataFrame, schools: DataFrame, networks: DataFrame,
                    extra_networks: DataFrame | None = None) -> DataFrame:
    """One verdict per distinct teacher request.

    ``extra_networks`` optionally adds (school_id, client_ip, request_id)
    rows that count as recognised for one request, e.g. from redeemed
    presence tickets.
    """
    v = bodies.parse_body("body")
    t = (requests.select("request_id", "received_at", "claims", "x_forwarded_for", "remote_addr",
                         v.alias("_v"))
         .select("request_id", "received_at", "claims", "x_forwarded_for", "remote_addr",
                 bodies.teacher_body_valid(F.col("_v")).alias("body_ok"),
                 bodies.text_field(F.col("_v"), "event_type").alias("event_type"),
                 bodies.number_field(F.col("_v"), "latitude").alias("latitude"),
                 bodies.number_field(F.col("_v"), "longitude").alias("longitude"),
                 F.try_variant_get(F.col("_v"), "$.accuracy_meters", "double").alias("accuracy_meters"),
                 bodies.text_field(F.col("_v"), "client_timestamp").alias("client_timestamp"))
         .dropDuplicates(["request_id"])
         .withColumn("recorded_at", wall_clock("received_at"))
         .withColumn("person_id", F.col("claims.user_id"))
         .withColumn("school_id", F.col("claims.school_id")))
    sch = schools.select(F.col("school_id").alias("_sid"), F.col("latitude").alias("_lat"),
                         F.col("longitude").alias("_lng"), F.col("geofence_radius_meters").alias("_r"))
    t = t.join(sch, t["school_id"] == sch["_sid"], "left")
    reason = (claims_reason()
              .when(~F.col("body_ok"), F.lit("invalid_body"))
              .when(~F.col("event_type").isin(*CHECKIN_EVENT_TYPES), F.lit("invalid_event_type"))
              .when(F.col("_sid").isNull(), F.lit("internal_error")))
    t = (t.withColumn("reason", reason).withColumn("_ok", F.col("reason").isNull())
         .withColumn("client_ip", client_ip("x_forwarded_for", "remote_addr")))
    ok = F.col("_ok")
    dist = haversine_m("latitude", "longitude", F.col("_lat").cast("double"), F.col("_lng").cast("double"))
    t = t.withColumn("distance_m", F.when(ok, dist))
    t = t.withColumn("gps_in_radius", F.when(ok, F.col("distance_m") <= F.col("_r")))
    allow = network_allow_list(networks)
    t = t.join(allow, ["school_id", "client_ip"], "left")
    recognized = F.coalesce(F.col("network_recognized"), F.lit(False))
    if extra_networks is not None:
        extra = extra_networks.select("request_id", F.lit(True).alias("_ticket")).distinct()
        t = t.join(extra, "request_id", "left")
        recognized = recognized | F.coalesce(F.col("_ticket"), F.lit(False))
    t = t.withColumn("network_recognized", F.when(ok, recognized))
    flags = join_reasons(("gps_out_of_radius", ~F.col("gps_in_radius")),
                         ("ip_not_whitelisted", ~F.col("network_recognized")))
    t = t.withColumn("reason", F.when(ok, flags).otherwise(F.col("reason")))
    t = t.withColumn("event_type", F.when(claims_reason().isNull() & F.col("body_ok"), F.col("event_type")))
    t = t.withColumn("status", F.when(~ok, F.lit("rejected"))
                     .when(F.col("reason").isNotNull(), F.lit("accepted_with_flag"))
                     .otherwise(F.lit("accepted")))
    return t.select(*TEACHER_CHECKIN_COLUMNS, "latitude", "longitude", "accuracy_meters", "client_timestamp", "received_at")


TEACHER_CHECKIN_COLUMNS = ["request_id", "status", "reason", "person_id", "school_id", "event_type",
                           "distance_m", "gps_in_radius", "client_ip", "network_recognized",
                           "recorded_at"]


# ---------------------------------------------------------------- the event log
def device_events(verdicts: DataFrame, *more: str) -> DataFrame:
    """Event-log rows of accepted and flagged device verdicts, with the columns ``more``; the payload omits card values and images."""
    kept = verdicts.filter(F.col("status").isin("accepted", "accepted_with_flag"))
    payload = F.to_json(F.struct("method", "event_type", "client_timestamp"))
    return kept.select(
        F.col("request_id").alias("id"), "school_id", "device_id", "schedule_id", "person_id",
        "person_type", "method", "event_type", F.lit(True).alias("is_valid"),
        F.col("reason").alias("flagged_reason"), payload.alias("raw_payload"), "recorded_at",
        F.to_date("recorded_at").alias("date"), *more)


def teacher_events(verdicts: DataFrame) -> DataFrame:
    """Event-log rows of accepted and flagged teacher verdicts: manual method, no device or lesson."""
    kept = verdicts.filter(F.col("status").isin("accepted", "accepted_with_flag"))
    payload = F.to_json(F.struct("event_type", "latitude", "longitude", "accuracy_meters",
                                 "client_timestamp"))
    return kept.select(
        F.col("request_id").alias("id"), "school_id", F.lit(None).cast("string").alias("device_id"),
        F.lit(None).cast("string").alias("schedule_id"), "person_id",
        F.lit("teacher").alias("person_type"), F.lit("manual").alias("method"), "event_type",
        F.lit(True).alias("is_valid"), F.col("reason").alias("flagged_reason"),
        payload.alias("raw_payload"), "recorded_at", F.to_date("recorded_at").alias("date"))


def device_log(requests: DataFrame, devices: DataFrame, credentials: DataFrame, people: DataFrame,
               schedules: DataFrame) -> DataFrame:
    """The ``device_events`` of ``device_checkin``, without carrying the requests that it rejects."""
    scans = flag_repeat_scans(recognised_scans(requests, devices, credentials))
    return device_events(finish_scans(scans, people, schedules))


def unmatched_and_face_events(verdicts: DataFrame, matches: DataFrame, schedules: DataFrame) -> DataFrame:
    """Event-log rows of judged face scans and of cards that nobody holds, with ``confidence_score``.

    ``matches`` holds the face results by ``request_id``. Scans that match
    nobody are kept as invalid, without a person.
    """
    faces = matches.select("request_id", "result", F.col("person_id").alias("_person"),
                           F.col("person_type").alias("_type"), "confidence_score", "flagged_reason")
    seen = verdicts.filter((F.col("status") == "processing") | (F.col("reason") == "credential_not_found")).join(
        faces, "request_id", "left").withColumn("_why", F.coalesce("result", "reason")).filter(F.col("_why").isNotNull())
    matched = F.col("_why") == "matched"
    return resolve_lesson(seen, schedules, "default_class_id", "class_id", out="_lesson").select(
        F.col("request_id").alias("id"), "school_id", "device_id", F.col("_lesson").alias("schedule_id"),
        F.when(matched, F.col("_person")).alias("person_id"), F.when(matched, F.col("_type")).alias("person_type"),
        "method", "event_type", matched.alias("is_valid"),
        F.when(matched, F.col("flagged_reason")).otherwise(F.col("_why")).alias("flagged_reason"),
        F.to_json(F.struct("method", "event_type", "client_timestamp")).alias("raw_payload"), "recorded_at",
        F.to_date("recorded_at").alias("date"), F.when(matched, F.col("confidence_score")).alias("confidence_score"))


def event_union(device_verdicts: DataFrame, teacher_verdicts: DataFrame) -> DataFrame:
    """Both channels as one event log (with ``raw_payload``)."""
    return device_events(device_verdicts).unionByName(teacher_events(teacher_verdicts))
