"""Loading tables into the database's declared schema, with a quarantine for rows that its constraints refuse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import sha256_hex
from rollcall.operators.quality import CHECKED_TABLES, UNIQUE_KEYS, broken_rules, with_broken_references
from rollcall.operators.rollup import DAILY_KEY, PERIOD_SOURCE, source_id
from rollcall.sources.schemas import DEFAULTS, FILLED_TABLES, SCHEMAS, STATUS_DEFAULTS, TIME_DEFAULTS

#: Every table after those that it refers to.
LOAD_ORDER = ["schools_ref", "people_ref", "schedules_ref", "school_networks", "devices", "credentials",
              "attendance_correction_log", "attendance_events", "qr_tokens", "attendance_daily", "attendance_period"]


def primary_key(table: str, columns: list[str]) -> Column:
    """The key of a row as text; rollup rows are named like in the correction log."""
    if table in ("attendance_daily", "attendance_period"):
        return source_id(DAILY_KEY if table == "attendance_daily" else PERIOD_SOURCE)
    return F.concat_ws("|", *(["person_id", "person_type"] if table == "people_ref" else [F.col(columns[0]).cast("string")]))


def declared(rows: DataFrame, table: str, as_of: str) -> DataFrame:
    """``rows`` with exactly the columns and types the database declares for ``table``.

    Columns that ``rows`` lacks take their default: a value, the time ``as_of``
    or, for ids, a digest of the row's key. Others become null.
    """
    def value(field) -> Column:
        if field.name in rows.columns:
            return F.col(field.name)
        if field.name == "id":
            return sha256_hex(primary_key(table, rows.columns)).substr(1, 32)
        if field.name == "status":
            return F.lit(STATUS_DEFAULTS[table])
        if field.name in TIME_DEFAULTS and not field.nullable:
            return F.lit(as_of)
        return F.lit(DEFAULTS.get(field.name))

    schema = FILLED_TABLES[table] if table in FILLED_TABLES else SCHEMAS[table]
    return rows.select(*[value(f).cast(f.dataType).alias(f.name) for f in schema])


def judged(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``row_key`` and ``refusal``: why the database would refuse a row, null if it wouldn't.

    The first that applies: ``constraint``, a rule of a column is broken;
    ``reference``, it points at a row that isn't in ``loaded``; ``duplicate``,
    another row without such faults has the same unique key and comes first.
    """
    columns, first = rows.columns, rows.columns[0]
    broken = F.size(broken_rules(table)) > 0 if table in CHECKED_TABLES else F.lit(False)
    rows = with_broken_references(rows.withColumn("_rule", broken), table, loaded).withColumn(
        "_fault", F.when(F.col("_rule"), "constraint").when(F.size("_broken") > 0, "reference"))
    late = [F.lit(False)]
    # rows that share a key with the first column in it share that column too, so none of them comes first
    for i, key in enumerate(k for t, k in UNIQUE_KEYS if t == table and first not in k):
        several = rows.filter("_fault is null").dropna(subset=key).groupBy(*key).agg(
            F.min(first).alias(f"_first{i}"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
        rows = rows.join(several, key, "left")
        late.append(F.coalesce(F.col(first) > F.col(f"_first{i}"), F.lit(False)))
    refusal = F.coalesce("_fault", F.when(reduce(Column.__or__, late), "duplicate"))
    return rows.select(*columns, primary_key(table, [first]).alias("row_key"), refusal.alias("refusal"))


def refused(parts: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, reason`` of all refused rows of judged tables."""
    return reduce(DataFrame.unionByName, [rows.filter(F.col("refusal").isNotNull()).select(
        F.lit(table).alias("table_name"), "row_key", F.col("refusal").alias("reason")) for table, rows in parts.items()]).distinct()
