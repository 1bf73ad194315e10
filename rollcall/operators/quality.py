"""Data-quality checks of the cached tables: the rules the database schema declares.

Parquet enforces none of PostgreSQL's constraints, so they are checked as
DataFrame jobs: each check is one pass over a table (plus an anti join per
foreign key) and reports one row per violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.schemas import (CORRECTION_STATUSES, DEVICE_TYPES, EVENT_METHODS,
                                      PERSON_TYPES, SCHEMAS, SOURCE_TABLES)

# Columns the schema allows to be null, per table.
NULLABLE = {
    "people_ref": ["class_id", "grade"],
    "devices": ["location", "default_class_id", "ip_address", "api_key_hash", "last_seen_at"],
    "credentials": ["credential_hash", "revoked_at"],
    "qr_tokens": ["used_at", "used_by_event_id"],
    "attendance_correction_log": ["reviewed_by", "reviewed_at"],
}

# Allowed values (exact case) per (table, column).
ALLOWED = {
    ("people_ref", "person_type"): PERSON_TYPES,
    ("credentials", "person_type"): PERSON_TYPES,
    ("credentials", "method"): EVENT_METHODS,
    ("devices", "device_type"): DEVICE_TYPES,
    ("attendance_correction_log", "source_table"): SOURCE_TABLES,
    ("attendance_correction_log", "status"): CORRECTION_STATUSES,
}

# Inclusive value ranges per (table, column).
RANGES = {("schedules_ref", "day_of_week"): (1, 7)}

# Maximum lengths in characters (varchar(n)) per (table, column).
MAX_LENGTH = {
    ("schools_ref", "name"): 255,
    ("people_ref", "full_name"): 255,
    ("people_ref", "grade"): 50,
    ("schedules_ref", "subject_name"): 150,
    ("school_networks", "label"): 100,
    ("school_networks", "ip_or_hostname"): 255,
    ("devices", "device_code"): 50,
    ("devices", "name"): 150,
    ("devices", "location"): 150,
    ("devices", "ip_address"): 45,
    ("devices", "api_key_hash"): 64,
    ("credentials", "credential_hash"): 128,
    ("qr_tokens", "token"): 20,
}

CHECKED_TABLES = ["schools_ref", "people_ref", "schedules_ref", "school_networks", "devices",
                  "credentials", "qr_tokens", "attendance_correction_log"]


def broken_rules(table: str) -> Column:
    """The rules that a row of ``table`` breaks, as an array of ``column_name, rule``."""
    checks = []
    for c in SCHEMAS[table].fieldNames():
        if c not in NULLABLE.get(table, []):
            checks.append((c, "not_null", F.col(c).isNull()))
    for (t, c), values in ALLOWED.items():
        if t == table:
            checks.append((c, "allowed", ~F.col(c).isin(*values)))
    for (t, c), (lo, hi) in RANGES.items():
        if t == table:
            checks.append((c, "range", ~F.col(c).between(lo, hi)))
    for (t, c), n in MAX_LENGTH.items():
        if t == table:
            checks.append((c, "length", F.length(c) > n))
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
        for c, r, cond in checks]))


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, column, rule) broken in one table, found in a single pass."""
    first = SCHEMAS[table].fieldNames()[0]
    return (df.select(F.col(first).cast("string").alias("row_key"), F.explode(broken_rules(table)).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.rule"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [constraint_violations(tables[t], t) for t in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


UNIQUE_KEYS = [
    ("schools_ref", ["school_id"]),
    ("people_ref", ["person_id", "person_type"]),
    ("schedules_ref", ["schedule_id"]),
    ("school_networks", ["id"]),
    ("devices", ["id"]),
    ("devices", ["school_id", "device_code"]),
    ("credentials", ["id"]),
    ("credentials", ["school_id", "method", "credential_hash"]),
    ("qr_tokens", ["id"]),
    ("qr_tokens", ["device_id", "token"]),
    ("attendance_correction_log", ["id"]),
]


def unique_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values carried by more than one row; a key with a null in it never clashes."""
    parts = []
    for table, key in UNIQUE_KEYS:
        df = tables[table].dropna(subset=key)
        parts.append(df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(
            F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


#: Declared references of each table: its columns, the table they point at and the columns there.
REFERENCES = {
    **{t: [(["school_id"], "schools_ref", ["school_id"])]
       for t in ("people_ref", "schedules_ref", "school_networks", "devices", "attendance_daily")},
    "credentials": [(["school_id"], "schools_ref", ["school_id"]),
                    (["person_id", "person_type"], "people_ref", ["person_id", "person_type"])],
    "qr_tokens": [(["device_id"], "devices", ["id"]), (["used_by_event_id"], "attendance_events", ["id"])],
    "attendance_events": [(["school_id"], "schools_ref", ["school_id"]), (["device_id"], "devices", ["id"]),
                          (["schedule_id"], "schedules_ref", ["schedule_id"])],
    "attendance_period": [(["school_id"], "schools_ref", ["school_id"]),
                          (["schedule_id"], "schedules_ref", ["schedule_id"])],
}


def with_broken_references(rows: DataFrame, table: str, tables: dict[str, DataFrame], out: str = "_broken") -> DataFrame:
    """``rows`` of ``table`` with the references that point at nothing in ``tables``, found in one pass over ``rows``.

    The array ``out`` has ``ref`` and ``ref_value``. References with a null in them pass.
    """
    columns, found = rows.columns, []
    for i, (cols, parent, parent_cols) in enumerate(REFERENCES.get(table, [])):
        names = [f"_{i}_{c}" for c in cols]
        known = tables[parent].select(*[F.col(p).alias(n) for p, n in zip(parent_cols, names)])
        if parent == "attendance_events":  # the large table is reduced to the ids asked for, where it lies
            known = known.join(rows.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]).distinct(), names, "left_semi")
        known = known.distinct().withColumn(f"_{i}", F.lit(True))
        rows = rows.join(known, reduce(Column.__and__, [F.col(c) == F.col(n) for c, n in zip(cols, names)]), "left")
        asked = reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])
        found.append(F.when(asked & F.col(f"_{i}").isNull(), F.struct(
            F.lit(",".join(cols)).alias("ref"), F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("ref_value"))))
    none = F.array().cast("array<struct<ref: string, ref_value: string>>")
    return rows.select(*columns, (F.array_compact(F.array(*found)) if found else none).alias(out))


def foreign_key_check(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """Rows whose declared reference points at nothing; references with a null pass."""
    tables = tables | {"attendance_events": events}
    parts = []
    for table in [t for t in REFERENCES if t in tables]:
        columns = {c for cols, _, _ in REFERENCES[table] for c in cols}
        key = F.col(tables[table].columns[0]).cast("string").alias("row_key")
        rows = with_broken_references(tables[table].select(key, *sorted(columns)), table, tables)
        parts.append(rows.select(F.lit(table).alias("table_name"), "row_key", F.explode("_broken").alias("b")).select(
            "table_name", "row_key", "b.*"))
    return reduce(DataFrame.unionByName, parts).distinct()


def delete_cascade(tables: dict[str, DataFrame], events: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Erase inactive schools and everything the schema deletes with them.

    Returns, per table, ``(surviving rows, all rows with a _fate column)``
    where ``_fate`` is ``removed``, ``nulled`` or ``kept``.
    """
    gone_schools = tables["schools_ref"].filter(~F.col("is_active")).select("school_id").distinct()
    fate: dict[str, DataFrame] = {}

    def by_school(df: DataFrame) -> DataFrame:
        g = gone_schools.withColumn("_gone", F.lit(True))
        return df.join(g, "school_id", "left").withColumn(
            "_fate", F.when(F.col("_gone"), F.lit("removed")).otherwise(F.lit("kept"))).drop("_gone")

    fate["schools_ref"] = tables["schools_ref"].withColumn(
        "_fate", F.when(~F.col("is_active"), F.lit("removed")).otherwise(F.lit("kept")))
    for t in ["people_ref", "schedules_ref", "school_networks", "devices"]:
        fate[t] = by_school(tables[t])
    gone_people = (fate["people_ref"].filter(F.col("_fate") == "removed")
                   .select("person_id", "person_type").distinct().withColumn("_pgone", F.lit(True)))
    cred = by_school(tables["credentials"]).join(gone_people, ["person_id", "person_type"], "left")
    fate["credentials"] = cred.withColumn(
        "_fate", F.when(F.col("_pgone"), F.lit("removed")).otherwise(F.col("_fate"))).drop("_pgone")
    gone_devices = (fate["devices"].filter(F.col("_fate") == "removed")
                    .select(F.col("id").alias("device_id")).distinct().withColumn("_dgone", F.lit(True)))
    qr = tables["qr_tokens"].join(gone_devices, "device_id", "left")
    fate["qr_tokens"] = qr.withColumn(
        "_fate", F.when(F.col("_dgone"), F.lit("removed")).otherwise(F.lit("kept"))).drop("_dgone")
    ev = by_school(events).join(gone_devices, "device_id", "left")
    ev = ev.withColumn("_fate", F.when(F.col("_fate") == "removed", F.lit("removed"))
                       .when(F.col("_dgone"), F.lit("nulled")).otherwise(F.lit("kept")))
    ev = ev.withColumn("device_id", F.when(F.col("_fate") == "nulled", F.lit(None)).otherwise(F.col("device_id")))
    fate["attendance_events"] = ev.drop("_dgone")
    out = {}
    for t, df in fate.items():
        cols = [c for c in df.columns if c != "_fate"]
        out[t] = (df.filter(F.col("_fate") != "removed").select(*cols), df)
    return out


def cascade_counts(fates: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    parts = [df.agg(F.lit(t).alias("table_name"),
                    F.count(F.when(F.col("_fate") == "removed", 1)).alias("removed"),
                    F.count(F.when(F.col("_fate") == "nulled", 1)).alias("nulled"),
                    F.count(F.when(F.col("_fate") != "removed", 1)).alias("remaining"))
             for t, (_, df) in fates.items()]
    return reduce(DataFrame.unionByName, parts)


def _person_lookup(people: DataFrame) -> DataFrame:
    return people.groupBy("person_id", "person_type").agg(
        F.bool_or("is_active").alias("p_active"), F.min("school_id").alias("p_school"),
        F.lit(True).alias("p_found"))


def credential_hygiene(credentials: DataFrame, people: DataFrame) -> DataFrame:
    """Credentials in an inconsistent state, one row per (credential, problem)."""
    c = credentials.join(_person_lookup(people), ["person_id", "person_type"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("is_active") & F.col("revoked_at").isNotNull(), F.lit("revoked_but_active")),
        F.when(~F.col("is_active") & F.col("revoked_at").isNull(), F.lit("inactive_unrevoked")),
        F.when(F.col("p_found").isNull(), F.lit("person_missing")),
        F.when(F.col("p_found") & ~F.col("p_active"), F.lit("person_inactive")),
        F.when(F.col("p_found") & (F.col("p_school") != F.col("school_id")), F.lit("other_school"))))
    return c.select(F.col("id").alias("credential_id"), F.explode(problems).alias("problem"),
                    "school_id", "person_id", "method")


def shared_credential_hashes(credentials: DataFrame) -> DataFrame:
    """Card or QR hashes active for more than one holder.

    Two holders share a school exactly when there are more holders than
    distinct schools, so no pairs are ever formed.
    """
    c = credentials.filter(F.col("is_active") & F.col("credential_hash").isNotNull())
    holders = c.select("method", "credential_hash", "school_id", "person_id", "person_type").distinct()
    g = holders.groupBy("method", "credential_hash").agg(
        F.count(F.lit(1)).alias("holders"), F.countDistinct("school_id").alias("schools"))
    return g.filter("holders > 1").withColumn("same_school_clash", F.col("holders") > F.col("schools"))


def credential_coverage(people: DataFrame, credentials: DataFrame) -> DataFrame:
    """Active people per school and type, and how many hold a usable card or QR credential."""
    p = people.filter("is_active").select("school_id", "person_id", "person_type").distinct()
    usable = (credentials.filter(F.col("is_active") & F.col("method").isin("rfid", "qr")
                                 & F.col("credential_hash").isNotNull())
              .groupBy("school_id", "person_id", "person_type").agg(
                  F.bool_or(F.col("method") == "rfid").alias("card"),
                  F.bool_or(F.col("method") == "qr").alias("qr")))
    j = p.join(usable, ["school_id", "person_id", "person_type"], "left")
    card, qr = F.coalesce("card", F.lit(False)), F.coalesce("qr", F.lit(False))
    g = j.groupBy("school_id", "person_type").agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(card, 1)).alias("with_card"),
        F.count(F.when(qr, 1)).alias("with_qr"), F.count(F.when(~card & ~qr, 1)).alias("with_none"))
    return g.withColumn("share_usable", (F.col("people") - F.col("with_none")) / F.col("people"))
