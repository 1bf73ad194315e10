"""Fraud and misuse operators: QR token replay, unknown cards and buddy check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.graph import connected_components
from rollcall.functions.columns import epoch_seconds_of_wall_clock

BUDDY_GAP_S = 2
BUDDY_MIN_DAYS = 3


def qr_token_redeem(scans: DataFrame, tokens: DataFrame) -> DataFrame:
    """Verdict of every QR scan that presents a kiosk token of its own device.

    ``scans`` has request_id, device_id, credential_value and recorded_at.
    A token is good once, inside its (inclusive) interval, unless it was
    already spent; later in-interval uses are replays.
    """
    tok = (tokens.groupBy("device_id", "token")
           .agg(F.min_by(F.struct("id", "valid_from", "valid_until", "used_at"), F.col("id")).alias("t"))
           .select("device_id", "token", "t.*").withColumnRenamed("id", "token_id"))
    s = scans.select("request_id", "device_id", F.col("credential_value").alias("token"), "recorded_at")
    j = s.join(tok, ["device_id", "token"])
    inside = (F.col("recorded_at") >= F.col("valid_from")) & (F.col("recorded_at") <= F.col("valid_until"))
    # an aggregate, so that a token presented very often doesn't meet in one task
    first = j.filter(inside).groupBy("token_id").agg(F.min(F.struct("recorded_at", "request_id")).alias("_first"))
    j = j.join(first, "token_id", "left")
    verdict = (F.when(F.col("recorded_at") < F.col("valid_from"), F.lit("not_yet_valid"))
               .when(F.col("recorded_at") > F.col("valid_until"), F.lit("expired"))
               .when(F.col("used_at").isNotNull() | (F.col("request_id") != F.col("_first.request_id")),
                     F.lit("replayed"))
               .otherwise(F.lit("redeemed")))
    return j.select("request_id", "token_id", "device_id", "recorded_at", verdict.alias("verdict"))


def spend_tokens(tokens: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The token table with ``used_at`` and ``used_by_event_id`` set for newly redeemed tokens."""
    red = verdicts.filter(F.col("verdict") == "redeemed").select(
        F.col("token_id").alias("id"), F.col("recorded_at").alias("_at"), F.col("request_id").alias("_by"))
    j = tokens.join(red, "id", "left")
    return j.select(*[F.coalesce(F.col("used_at"), F.col("_at")).alias("used_at") if c == "used_at"
                      else F.coalesce(F.col("used_by_event_id"), F.col("_by")).alias("used_by_event_id")
                      if c == "used_by_event_id" else F.col(c) for c in tokens.columns])


def unenrolled_cards(verdicts: DataFrame, credentials: DataFrame, min_requests: int = 3) -> DataFrame:
    """Unrecognised card and QR values (as hashes) presented at least ``min_requests`` times per school."""
    miss = verdicts.filter(F.col("reason") == "credential_not_found").select(
        "school_id", "method", F.col("credential_hash").alias("value_hash"), "recorded_at")
    g = miss.groupBy("school_id", "method", "value_hash").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct(F.to_date("recorded_at")).alias("days"),
        F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias("last_seen"))
    g = g.filter(F.col("requests") >= min_requests)
    held = (credentials.filter(F.col("is_active") & F.col("credential_hash").isNotNull())
            .select(F.col("school_id").alias("_other"), "method", F.col("credential_hash").alias("value_hash"))
            .distinct())
    other = (g.select("school_id", "method", "value_hash").join(held, ["method", "value_hash"])
             .filter(F.col("_other") != F.col("school_id"))
             .select("school_id", "method", "value_hash").distinct().withColumn("_o", F.lit(True)))
    return g.join(other, ["school_id", "method", "value_hash"], "left").withColumn(
        "also_at_other_school", F.coalesce("_o", F.lit(False))).drop("_o")


def buddy_occurrences(device_events: DataFrame, gap_s: int = BUDDY_GAP_S) -> DataFrame:
    """Back-to-back scans of two different people at one device, at most ``gap_s`` apart.

    Events are windowed per device and day, so a busy gate spreads over many
    tasks; the first scan of a day pairs with the device's last scan of the
    previous day through a small per-day aggregate.
    """
    ev = device_events.filter(F.col("person_id").isNotNull() & F.col("device_id").isNotNull()).select(
        "id", "device_id", "person_id", "person_type", "recorded_at", "date",
        F.concat_ws("|", "person_id", "person_type").alias("_who"))
    last = (ev.groupBy("device_id", "date")
            .agg(F.max_by(F.struct("recorded_at", "person_id", "person_type", "_who"),
                          F.struct("recorded_at", "id")).alias("_l"))
            .select("device_id", F.date_add("date", 1).alias("date"), "_l"))
    w = Window.partitionBy("device_id", "date").orderBy("recorded_at", "id")
    prev = F.lag(F.struct("recorded_at", "person_id", "person_type", "_who")).over(w)
    ev = ev.withColumn("_p", prev).join(last, ["device_id", "date"], "left").withColumn(
        "_p", F.coalesce("_p", "_l"))
    gap = epoch_seconds_of_wall_clock("recorded_at") - epoch_seconds_of_wall_clock(F.col("_p.recorded_at"))
    pair = ev.filter(F.col("_p").isNotNull() & (gap <= gap_s) & (F.col("_p._who") != F.col("_who")))
    a_first = F.col("_who") < F.col("_p._who")
    return pair.select(
        F.when(a_first, F.col("person_id")).otherwise(F.col("_p.person_id")).alias("person_a"),
        F.when(a_first, F.col("person_type")).otherwise(F.col("_p.person_type")).alias("type_a"),
        F.when(a_first, F.col("_p.person_id")).otherwise(F.col("person_id")).alias("person_b"),
        F.when(a_first, F.col("_p.person_type")).otherwise(F.col("person_type")).alias("type_b"),
        "device_id", "date")


def buddy_scan_pairs(device_events: DataFrame, min_days: int = BUDDY_MIN_DAYS) -> DataFrame:
    """Pairs of people repeatedly scanned back to back, on at least ``min_days`` dates."""
    occ = buddy_occurrences(device_events)
    g = occ.groupBy("person_a", "type_a", "person_b", "type_b").agg(
        F.countDistinct("date").alias("pair_days"), F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("device_id").alias("devices"))
    return g.filter(F.col("pair_days") >= min_days)


def buddy_groups(pairs: DataFrame) -> DataFrame:
    """People linked by buddy pairs, grouped into connected rings of two or more."""
    edges = pairs.select(F.concat_ws("|", "person_a", "type_a").alias("src"),
                         F.concat_ws("|", "person_b", "type_b").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label").filter(F.col("group_size") >= 2)
    parts = F.split("node", r"\|")
    return out.select(parts[0].alias("person_id"), parts[1].alias("person_type"),
                      F.col("label").alias("group_key"), "group_size")
