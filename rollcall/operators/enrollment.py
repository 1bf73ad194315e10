"""Bulk credential enrollment by school admins, and encrypted face templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import blank, hms_of, sha256_hex, wall_clock
from rollcall.operators.checkin import claims_reason
from rollcall.operators.rollup import DAILY_CUTOFF, DAILY_KEY, is_late, source_id
from rollcall.sources.schemas import DEVICE_METHODS

ENROLLMENT_COLUMNS = ["request_id", "verdict", "school_id", "person_id", "person_type", "method",
                      "credential_hash"]


def credential_enrollment(requests: DataFrame, people: DataFrame, credentials: DataFrame) -> DataFrame:
    """One verdict per enrollment request; enrolled rows carry the value's SHA-256 only.

    The first failing check decides: token, admin role, method, person at
    the admin's school, face (queued for a template), empty value, value
    already stored for that school and method, or the same value enrolled by
    an earlier request of this batch in ``(received_at, request_id)`` order.
    """
    r = requests.withColumn("school_id", F.col("claims.school_id"))
    known = people.select("school_id", "person_id", "person_type").distinct().withColumn("_known", F.lit(True))
    r = r.join(known, ["school_id", "person_id", "person_type"], "left")
    r = r.withColumn("_hash", F.when(~blank("credential_value"), sha256_hex("credential_value")))
    stored = (credentials.filter(F.col("credential_hash").isNotNull())
              .select("school_id", "method", F.col("credential_hash").alias("_hash")).distinct()
              .withColumn("_exists", F.lit(True)))
    r = r.join(stored, ["school_id", "method", "_hash"], "left")
    c = F.col("claims")
    verdict = (F.when(c.isNull(), F.lit("missing_token"))
               .when(c["exp"].isNull() | (c["exp"] <= F.unix_seconds("received_at")), F.lit("invalid_token"))
               .when(F.coalesce(c["role"], F.lit("")) != "admin", F.lit("forbidden"))
               .when(~F.coalesce(F.col("method").isin(*DEVICE_METHODS), F.lit(False)), F.lit("invalid_method"))
               .when(F.col("_known").isNull(), F.lit("person_not_found"))
               .when(F.col("method") == "face", F.lit("queued"))
               .when(blank("credential_value"), F.lit("missing_credential"))
               .when(F.col("_exists"), F.lit("credential_exists")))
    r = r.withColumn("verdict", verdict)
    w = Window.partitionBy("school_id", "method", "_hash").orderBy("received_at", "request_id")
    cand = r.filter(F.col("verdict").isNull()).withColumn("_n", F.row_number().over(w)).withColumn(
        "verdict", F.when(F.col("_n") > 1, F.lit("duplicate_in_batch")).otherwise(F.lit("enrolled"))).drop("_n")
    out = r.filter(F.col("verdict").isNotNull()).unionByName(cand)
    return out.select("request_id", "verdict", "school_id", "person_id", "person_type", "method",
                      F.when(F.col("verdict") == "enrolled", F.col("_hash")).alias("credential_hash"),
                      "received_at")


def enrolled_credentials(verdicts: DataFrame) -> DataFrame:
    """New credentials rows of enrolled requests; the id is a hash of the natural key."""
    e = verdicts.filter(F.col("verdict") == "enrolled")
    return e.select(
        sha256_hex(F.concat_ws("|", "school_id", "method", "credential_hash")).substr(1, 32).alias("id"),
        "school_id", "person_id", "person_type", "method", "credential_hash", F.lit(True).alias("is_active"),
        wall_clock("received_at").alias("enrolled_at"), F.lit(None).cast("timestamp_ntz").alias("revoked_at"))


def late_enrollment_recovery(verdicts: DataFrame, enrollments: DataFrame, events: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rows of people whose card was scanned before it was enrolled, with and without those scans.

    ``verdicts`` are those of device requests, ``daily`` has absences filled in.
    One row per person and day with a ``recovered`` scan: the old and new
    status, first check-in and last check-out.
    """
    card = ["school_id", "method", "credential_hash"]
    owners = enrollments.filter(F.col("verdict") == "enrolled").select(*card, "person_id", "person_type")
    missed = verdicts.filter(F.col("reason") == "credential_not_found").select(*card, "event_type", "recorded_at")
    found = missed.join(owners, card).withColumn("date", F.to_date("recorded_at"))
    days = found.select(*DAILY_KEY).distinct()
    logged = events.join(days, DAILY_KEY, "left_semi")
    both = found.select(*DAILY_KEY, "event_type", "recorded_at", F.lit(1).alias("_n")).unionByName(
        logged.select(*DAILY_KEY, "event_type", "recorded_at", F.lit(0).alias("_n")))
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("recorded_at"))
    new = both.groupBy(*DAILY_KEY).agg(F.sum("_n").alias("recovered"), hms_of(F.min(at("check_in"))).alias("new_first_check_in"),
                                       hms_of(F.max(at("check_out"))).alias("new_last_check_out"))
    old = daily.select(*DAILY_KEY, *[F.col(c).alias(f"old_{c}") for c in ("status", "first_check_in", "last_check_out")])
    status = F.when(is_late("new_first_check_in", F.lit(DAILY_CUTOFF)), "Terlambat").otherwise("Hadir")
    return new.join(old, DAILY_KEY, "left").select(
        source_id(DAILY_KEY).alias("source_id"), "recovered", "old_status", status.alias("new_status"), "old_first_check_in",
        "new_first_check_in", "old_last_check_out", "new_last_check_out")


def face_template_enroll(embeddings: DataFrame, credentials: DataFrame, key: str) -> DataFrame:
    """Encrypted face templates for active face credentials.

    ``embeddings`` has credential_id, embedding (array<float>), model_version,
    quality_score and created_at. The embedding is stored as
    ``aes_encrypt(to_json(embedding), key)`` (AES-GCM); the template id is a
    hash of credential, model version and embedding: a credential may hold
    several faces, and enrolling the same one again replaces its template.
    """
    faces = (credentials.filter(F.col("is_active") & (F.col("method") == "face"))
             .select(F.col("id").alias("credential_id")))
    e = embeddings.join(faces, "credential_id", "left_semi")
    return e.select(
        sha256_hex(F.concat_ws("|", "credential_id", "model_version", F.to_json("embedding"))).substr(1, 32).alias("id"),
        "credential_id",
        F.aes_encrypt(F.to_json("embedding"), F.lit(key), F.lit("GCM")).alias("embedding_encrypted"),
        "model_version", F.col("quality_score").cast("decimal(5,2)").alias("quality_score"), "created_at")


def decrypt_templates(templates: DataFrame, key: str) -> DataFrame:
    """Templates with the embedding decrypted back to ``array<float>``."""
    text = F.aes_decrypt("embedding_encrypted", F.lit(key), F.lit("GCM")).cast("string")
    return templates.withColumn("embedding", F.from_json(text, "array<float>"))
