"""Device signing keys in force per event, and single-use on-site presence tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.checkin import teacher_checkin

TICKET = ["verifier_id", "nonce"]


def device_key_asof(events: DataFrame, device_keys: DataFrame) -> DataFrame:
    """The device key in force when each event was recorded (signatures are not verified here).

    A key is in force from ``registered_at`` (inclusive) to ``revoked_at``
    (exclusive; null is open-ended), whatever ``is_active`` says today; the
    latest registration wins when intervals overlap. ``key_status``:
    ``unsigned`` (the device has no key, so it doesn't sign), ``no_valid_key``
    (none of its keys was in force) or ``key_found``. A device's few keys
    travel as one array, so the join never multiplies events.
    """
    keys = device_keys.groupBy("device_id").agg(
        F.collect_list(F.struct("registered_at", "id", "revoked_at")).alias("_keys"))
    at = F.col("recorded_at")
    in_force = F.filter("_keys", lambda k: (k["registered_at"] <= at)
                        & (k["revoked_at"].isNull() | (at < k["revoked_at"])))
    found = events.select("id", "device_id", "recorded_at").join(keys, "device_id", "left").withColumn(
        "key_id", F.array_max(in_force)["id"])
    status = (F.when(F.col("_keys").isNull(), "unsigned").when(F.col("key_id").isNull(), "no_valid_key")
              .otherwise("key_found"))
    return found.select("id", "device_id", "recorded_at", "key_id", status.alias("key_status"))


def presence_ticket_redeem(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Verdict of each ticket that a teacher sends with a check-in.

    ``tickets`` are the presented ones with their verifier; ``checkins`` are
    the teacher verdicts. Verdicts in order: ``checkin_rejected`` (the request
    itself was turned down), ``unknown`` (never issued, or not by an active
    verifier of that school), ``not_yet_valid``, ``expired``, ``replayed``
    (spent before, or an earlier valid use exists) and ``redeemed``. Both
    interval ends are inclusive. The first use comes from an aggregate, so a
    ticket that thousands send is no burden to one task.
    """
    at = F.col("recorded_at")
    sent = tickets.join(checkins.filter(F.col("status") != "rejected").select("request_id", "school_id", "recorded_at"),
                        "request_id", "left")
    known = (F.col("issued_at").isNotNull() & F.col("verifier_is_active")
             & (F.col("verifier_school_id") == F.col("school_id")))
    valid = sent.filter(known & at.between(F.col("issued_at"), F.col("expires_at")))
    first = valid.groupBy(*TICKET).agg(F.min(F.struct("recorded_at", "request_id")).alias("_first"))
    verdict = (F.when(at.isNull(), "checkin_rejected").when(~F.coalesce(known, F.lit(False)), "unknown")
               .when(at < F.col("issued_at"), "not_yet_valid").when(at > F.col("expires_at"), "expired")
               .when(F.col("used_at").isNotNull() | (F.col("request_id") != F.col("_first.request_id")), "replayed")
               .otherwise("redeemed"))
    return sent.join(first, TICKET, "left").select("request_id", "school_id", *TICKET, "recorded_at",
                                                   verdict.alias("verdict"))


def spend_tickets(tickets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The issued tickets, once each, with ``used_at`` and ``used_by_event_id`` set for those now redeemed."""
    used = verdicts.filter(F.col("verdict") == "redeemed").select(
        *TICKET, F.col("recorded_at").alias("_at"), F.col("request_id").alias("used_by_event_id"))
    issued = tickets.filter(F.col("issued_at").isNotNull()).groupBy(*TICKET).agg(
        *[F.max(c).alias(c) for c in ("issued_at", "expires_at", "used_at")])
    return issued.join(used, TICKET, "left").withColumn("used_at", F.coalesce("used_at", "_at")).drop("_at")


def teacher_checkin_with_tickets(requests: DataFrame, schools: DataFrame, networks: DataFrame,
                                 ticket_verdicts: DataFrame) -> DataFrame:
    """Teacher verdicts where a redeemed ticket makes a verifier-only school network count.

    Only a network of the request's school that is active and needs a
    verifier can be unlocked, and only for the request that redeemed the
    ticket.
    """
    verifier_nets = (networks.filter(F.col("is_active") & F.col("requires_local_verifier"))
                     .select("school_id", F.col("ip_or_hostname").alias("client_ip")).distinct())
    base = teacher_checkin(requests, schools, networks)
    redeemed = ticket_verdicts.filter(F.col("verdict") == "redeemed").select("request_id").distinct()
    unlock = (base.select("request_id", "school_id", "client_ip").join(redeemed, "request_id", "left_semi")
              .join(verifier_nets, ["school_id", "client_ip"], "left_semi"))
    return teacher_checkin(requests, schools, networks, extra_networks=unlock)
